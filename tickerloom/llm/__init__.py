"""Text corpus preprocessing for language model training.

| Module | Purpose |
| --- | --- |
| `url_filter` | Allow or block pages by host and path rules |
| `html_extraction` | Extract the main text from web pages |
| `language` | Detect the language of each text |
| `toxicity` | Score and filter out toxic texts |
| `near_duplicates` | Cluster near-duplicate texts |
| `embedding_duplicates` | Cluster embeddings with high cosine similarity |
| `fingerprints` | Compute compact signatures that approximate edit distance |
| `repeats` | Remove passages duplicated from an earlier document |
| `mixing` | Upsample and downsample documents to match target source weights |
| `tokenization` | Encode texts to token ids and decode them |
| `alignment` | Align the tokens of two vocabularies over the same text |
| `packing` | Pack fixed-length training sequences without splitting documents that fit |
| `conversations` | Validate chats and repair their role order |

Each operator documents its required columns, usually an integer ``doc_id`` and a ``text``. Extra columns never cause
name collisions. ``queries`` applies each operator to the tables in a directory.
"""
