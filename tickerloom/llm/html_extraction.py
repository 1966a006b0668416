"""The main text of web pages, by a suffix array over the pages of each host.

A site wraps all its articles in one template. So the tags and words of a host's pages are laid end to end and their
suffixes sorted; the long substrings that recur on many distinct pages cover the template, and the unique runs remain.

Pages are parsed and suffix-sorted once, where they lie, in shards of bounded size, so a host with a third of all pages
is just many tasks. Each shard reports the intervals of its suffix array by 64-bit hashes that include the host. Their
page counts are summed over the host and over each of its sections and sent back, so no text depends on the shards.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    struct,
    xxhash64,
)

from tickerloom.llm.batches import split_batches
from tickerloom.llm.expressions import valid_utf8
from tickerloom.llm.html_blocks import Block, Page, Region, parse_page
from tickerloom.llm.html_content import (
    TemplateThresholds,
    dedup_key_texts,
    select_main_text,
)
from tickerloom.llm.page_streams import PageStream, Repeats, serialize_pages
from tickerloom.llm.parcels import (
    pack_by_route,
    parcel_sort_order,
    apply_per_bucket,
    unpack_records,
)
from tickerloom.llm.url_filter import extract_host, extract_path
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import (
    Materializer,
    broadcast_if_small,
    materialize,
    eager_shuffle_cleanup,
    ensure_parallelism,
    choose_task_count,
)

# A shard holds about this many pages, or fewer if they would have more bytes than this.
SHARD_PAGES = 2048
SHARD_BYTES = 2 << 20
# The hashes outweigh the pages, so they are shuffled in this many parts, one after another. Within a part, a task sums
# those from about so many bytes of tags and words.
NUM_PASSES = 4
BUCKET_BYTES = 8 << 20
# The columns that name the groups of pages within which runs are counted.
SCOPES = ("host", "section")
# A section is a path's first folder. After a language code, as in /en/sport/, the next belongs to it unless numbered.
SECTION_PATTERN = r"\A(/[a-z]{2}(?:[-_][A-Za-z]{2})?/[^/\d]+|/[^/]+)/."
# The bytes of a run's section and of its number of pages in each scope. They repeat, so they travel apart from the
# hashes and compress to almost nothing.
COUNT_WIDTHS = (8, 2, 2)

_LIST_COLUMNS = (*SCOPES, "blocks", "identity", "variant")
_COMPRESSED_COLUMNS = ("lines", "back_references", "structure")


def _digest(lines: Iterable[str]) -> int:
    return int.from_bytes(
        hashlib.blake2b("\n".join(lines).encode(), digest_size=8).digest(), signed=True
    )


def _page_digests(page: Page) -> tuple[int, int]:
    """Of what makes pages copies, and of all tags and words. Among copies, the least of the latter is counted."""
    return _digest(dedup_key_texts(page)), _digest(
        line for block in page.blocks for line in (*block.tags, block.text)
    )


def extract_main_texts_locally(
    sources: list[str | None], template: TemplateThresholds
) -> list[str]:
    """The main text of each of a few pages that make up one host and section."""
    pages = [parse_page(source or "") for source in sources]
    nowhere = [0] * len(sources)
    ranked = sorted(
        ((*_page_digests(page), index) for index, page in enumerate(pages)),
        reverse=True,
    )
    distinct = list({known_by: index for known_by, _, index in ranked}.values())
    blocks = [len(page.blocks) for page in pages]
    stream = PageStream(
        serialize_pages(pages, template.tokens),
        blocks,
        nowhere,
        nowhere,
        template.tokens,
    )
    back_references = stream.back_references()
    *_, totals = stream.tally(back_references, np.isin([range(len(pages))], distinct))
    supports = stream.support(*stream.repeats(back_references, totals))
    return [
        select_main_text(page, [support] * 2, [len(distinct)] * 2, template)
        for page, support in zip(pages, supports)
    ]


def _make_shard(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """One row for all these pages."""
    listed = rows.sort_by([(scope, "ascending") for scope in SCOPES]).to_pydict()
    pages = [parse_page(source or "") for source in listed["html"]]
    listed["blocks"], lines = [len(page.blocks) for page in pages], serialize_pages(
        pages, length
    )
    listed["identity"], listed["variant"] = zip(*map(_page_digests, pages))
    back_references = PageStream(
        lines, listed["blocks"], listed["host"], listed["section"], length
    ).back_references()

    linked = [block.linked for page in pages for block in page.blocks]
    regions = [
        [list(vars(region).values()) for region in page.regions] for page in pages
    ]
    structure = json.dumps([listed["page_id"], listed["url"], linked, regions]).encode()
    packed = [
        pa.Codec("zstd", 7).compress(part, asbytes=True)
        for part in (lines, back_references, structure)
    ]
    shard = (
        {name: listed[name] for name in _LIST_COLUMNS}
        | dict(zip(_COMPRESSED_COLUMNS, packed))
        | {"size": len(lines)}
    )
    return pa.RecordBatch.from_pylist([shard])


def _decompress_column(row: dict, name: str) -> bytes:
    return pa.input_stream(pa.py_buffer(row[name]), compression="zstd").read()


def _load_page_stream(shard: dict, length: int) -> tuple[PageStream, np.ndarray]:
    stream = PageStream(
        _decompress_column(shard, "lines"),
        shard["blocks"],
        shard["host"],
        shard["section"],
        length,
    )
    return stream, np.frombuffer(_decompress_column(shard, "back_references"), "<u4")


def _pages(shard: dict) -> tuple[pa.Table, list[Page]]:
    """The ``page_id`` and ``url`` of a shard's pages, and the pages without their tags."""
    ids, urls, linked, regions = json.loads(_decompress_column(shard, "structure"))
    texts = _decompress_column(shard, "lines").decode().split("\n")[1::2]
    blocks = (Block(text, links, []) for text, links in zip(texts, linked))
    pages = [
        Page(list(islice(blocks, count)), [Region(*region) for region in own])
        for count, own in zip(shard["blocks"], regions)
    ]
    return (
        pa.table(
            {"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string())}
        ),
        pages,
    )


def _build_shards(pages: DataFrame, length: int) -> DataFrame:
    """The parsed pages, with one numbered row for each shard. The numbers hold only once the rows are stored."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _make_shard(rows, length)
            for rows in split_batches(
                batches, "html", SHARD_BYTES, SHARD_BYTES // SHARD_PAGES
            )
        )

    rows = ensure_parallelism(
        pages.select(col("page_id").cast("long"), valid_utf8("url"), valid_utf8("html"))
    )
    rows = rows.withColumn("host", xxhash64(extract_host(col("url"))))
    rows = rows.withColumn(
        "section",
        xxhash64("host", regexp_extract(extract_path(col("url")), SECTION_PATTERN, 1)),
    )
    columns = [
        *[f"{name} array<long>" for name in _LIST_COLUMNS],
        *[f"{name} binary" for name in _COMPRESSED_COLUMNS],
        "size long",
    ]
    return rows.mapInArrow(make, ", ".join(columns)).withColumn(
        "shard", monotonically_increasing_id()
    )


def _count_distinct_pages(shards: DataFrame) -> DataFrame:
    """Each shard's ``counted`` pages, as cells of a table of pages by scope, and its groups' ``distinct`` pages."""
    listed = posexplode(arrays_zip(*SCOPES, "identity", "variant")).alias(
        "index", "page"
    )
    scopes = posexplode(array(*[f"page.{scope}" for scope in SCOPES])).alias(
        "scope", "group"
    )
    pages = shards.select("shard", listed).select("*", scopes)
    group = ["scope", "group"]
    firsts = pages.groupBy(*group, "page.identity").agg(
        F.min(struct("page.variant", "shard", "index")).alias("one")
    )
    cell = col("one.index") * len(SCOPES) + col("scope")
    counted = firsts.groupBy("one.shard").agg(collect_list(cell).alias("counted"))
    sizes = join_null_safe(
        pages.select("shard", *group).distinct(), firsts.groupBy(*group).count(), group
    )
    distinct = map_from_entries(collect_list(struct("group", "count"))).alias(
        "distinct"
    )
    return sizes.groupBy("shard").agg(distinct).join(counted, "shard", "left")


def _encode_reply(places: np.ndarray, totals: np.ndarray) -> bytes:
    """The totals of the runs at these places in a parcel. As steps and in planes of bytes, they compress very well."""
    numbers = np.vstack([np.diff(places, prepend=0), totals]).astype("<i8").ravel()
    return pa.compress(
        numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decode_reply(reply: dict) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(_decompress_column(reply, "totals"), np.uint8).reshape(8, -1)
    numbers = planes.T.flatten().view("<i8").reshape(1 + len(SCOPES), -1)
    return np.cumsum(numbers[0]), numbers[1:]


def _count_shared_runs(
    shards: DataFrame, length: int, buckets: int, part: int
) -> DataFrame:
    """For each ``shard`` and ``route``, the ``totals`` of those runs in one part that several pages have."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            counted = np.zeros((len(shard["blocks"]), len(SCOPES)), bool)
            counted.put(shard["counted"] or [], True)
            stream, back_references = _load_page_stream(shard, length)
            hashes, sections, counts = stream.tally(
                back_references, counted.T, part, NUM_PASSES
            )
            routes = hashes // NUM_PASSES % buckets
            (used, named), (_, tallied) = pack_by_route(
                [hashes], [8], routes
            ), pack_by_route([sections, *counts], COUNT_WIDTHS, routes)
            sender = np.full(len(used), shard["shard"])
            yield pa.record_batch(
                {"bucket": used, "shard": sender, "hashes": named, "counts": tallied}
            )

    def total(mail: pa.Table) -> pa.Table:
        (hashes,), offsets = unpack_records(mail["hashes"], [8])
        (sections, *counts), _ = unpack_records(mail["counts"], COUNT_WIDTHS)
        runs = [
            pa.array(keys).dictionary_encode().indices.to_numpy()
            for keys in (hashes, hashes ^ sections)
        ]
        totals = np.array(
            [
                np.bincount(numbers, pages)[numbers]
                for numbers, pages in zip(runs, counts)
            ],
            np.int64,
        )
        shared = np.flatnonzero(totals.max(axis=0) > 1)
        by_parcel = np.split(shared, np.searchsorted(shared, offsets[1:-1]))
        answered = np.flatnonzero(list(map(len, by_parcel)))
        replies = [
            _encode_reply(by_parcel[one] - offsets[one], totals[:, by_parcel[one]])
            for one in answered
        ]
        address = {
            "shard": mail["shard"].take(answered),
            "route": mail["bucket"].to_numpy()[answered] * NUM_PASSES + part,
        }
        return pa.table({**address, "totals": pa.array(replies, pa.binary())})

    schema = "bucket long, shard long, hashes binary, counts binary"
    mail = shards.drop("structure", "distinct").mapInArrow(report, schema)
    return apply_per_bucket(
        mail, buckets, total, "shard long, route long, totals binary"
    )


def _page_counts_by_scope(
    hashes: np.ndarray, replies: pa.Table, buckets: int
) -> np.ndarray:
    """By scope, the pages of each of a shard's distinct runs; 0 where no other page has it."""
    routes = (hashes % (NUM_PASSES * buckets)).astype(np.int64)
    order = parcel_sort_order(routes)
    totals = np.zeros((len(SCOPES), len(hashes)), np.int64)
    for start, reply in zip(
        np.searchsorted(routes[order], replies["route"].to_numpy()), replies.to_pylist()
    ):
        places, counts = _decode_reply(reply)
        totals[:, order[start + places]] = counts
    return totals


def _map_shards_with_repeats(
    pages: DataFrame,
    length: int,
    store: Materializer,
    use: Callable[[dict, PageStream, list[Repeats]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``use`` to every shard, its stream and its repeats in each scope."""

    def apply(shard_row: pa.Table, mail: pa.Table) -> pa.Table:
        (shard,) = shard_row.to_pylist()
        stream, back_references = _load_page_stream(shard, length)
        totals = _page_counts_by_scope(
            stream.distinct_hashes(back_references), mail, buckets
        )
        return use(shard, stream, stream.repeats(back_references, totals))

    with eager_shuffle_cleanup(pages.sparkSession):
        shards = store(_build_shards(pages, length), "page-shards")
        buckets = choose_task_count(
            pages.sparkSession,
            shards.select(F.sum("size")).first()[0] or 0,
            BUCKET_BYTES,
            1 << 16,
        )
        census = broadcast_if_small(
            store(_count_distinct_pages(shards), "shard-census")
        )
        shards = shards.drop("identity", "variant").join(census, "shard")
        parts = [
            store(_count_shared_runs(shards, length, buckets, part), "shared-runs")
            for part in range(NUM_PASSES)
        ]
    return (
        shards.groupBy("shard")
        .cogroup(reduce(DataFrame.union, parts).groupBy("shard"))
        .applyInArrow(apply, schema)
    )


def extract_main_text(
    pages: DataFrame,
    template: TemplateThresholds = TemplateThresholds(),
    store: Materializer = materialize,
) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the kept blocks in page order, one per line. Pages are read in full; null or empty HTML gives empty
    text, and of two equally weighty articles the first is taken. Urls that are null or have no host count as one host.
    Copies and reprints of an article are no evidence of a template, so they keep their text, as do repeated rows. Null
    ids stay null, and an empty table gives no rows.

    The result reads tables in the shared folder. With a workspace's ``store`` they are removed when that is closed.
    """

    def extract(shard: dict, stream: PageStream, repeats: list[Repeats]) -> pa.Table:
        (names, read), sizes = _pages(shard), dict(shard["distinct"])
        distinct = zip(*[map(sizes.get, shard[scope]) for scope in SCOPES])
        judged = zip(read, zip(*map(stream.support, repeats)), distinct)
        return names.append_column(
            "text", pa.array([select_main_text(*page, template) for page in judged])
        )

    return _map_shards_with_repeats(
        pages, template.tokens, store, extract, "page_id long, url string, text string"
    )


def repeated_passages(
    pages: DataFrame,
    template: TemplateThresholds = TemplateThresholds(),
    store: Materializer = materialize,
) -> DataFrame:
    """The repeats by which ``extract_main_text`` judges each page: a ``passage`` and its host's ``pages`` with it."""

    def quote(shard: dict, stream: PageStream, repeats: list[Repeats]) -> pa.Table:
        owners, passages = stream.quote(repeats[0])
        found = (
            _pages(shard)[0]
            .take(owners)
            .append_column("passage", pa.array(passages, pa.string()))
        )
        return found.append_column("pages", pa.array(repeats[0].pages))

    return _map_shards_with_repeats(
        pages,
        template.tokens,
        store,
        quote,
        "page_id long, url string, passage string, pages long",
    )
