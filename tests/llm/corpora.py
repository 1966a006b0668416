"""Helpers for building small synthetic corpora."""

import random

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row size draw copies version spans bytes kept score bucket host weight sign node turn a.b".split()


def random_words(
    count, seed, syllables="ka lo mi ren tu sha vo bel dor ix an ou".split()
):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count, seed, *syllables):
    return " ".join(random_words(count, seed, *syllables))


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return create_df(spark, schema, *rows).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(df):
    table = df.toArrow()
    assert (
        table.column_names[-len(CONFLICTING_COLUMN_NAMES) :] == CONFLICTING_COLUMN_NAMES
    )
    assert all(
        set(table[name].to_pylist()) == {f"own {name}"}
        for name in CONFLICTING_COLUMN_NAMES
    )


def reference_components(nodes, edges):
    """Map each node to its connected component, propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    while pending_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in pending_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
