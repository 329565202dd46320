"""Tokens of documents and of their sections, from one encoding of the whole text.

Encoding sections one by one splits tokens at their borders and so counts too
many. Here each text is encoded once, the byte span of every token follows from
the lengths of the tokens before it, and spans are joined to sections by place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.scratch import read

#: How the byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "end", "most")


def section_counts(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; both end offsets rise and reach the same last byte.

    A token across a border belongs to the section of its first byte (``start``),
    of its last byte (``end``), or of most of its bytes (``most``; of equal or
    more than two parts, the section of the middle byte, the earlier of two).
    """
    starts = np.concatenate([[0], token_ends[:-1]])
    place = {"start": starts, "end": token_ends - 1, "most": (starts + token_ends - 1) // 2}[rule]
    return np.bincount(np.searchsorted(section_ends, place, side="right"), minlength=len(section_ends))


def _count(vocabulary, rule: str):
    def run(batches: Iterator[pa.RecordBatch]):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())}
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in batches:
            totals, offsets, ends, counts = [], [0], [], []
            for text, raw in zip(batch.column(1).to_pylist(), hashing.text_bytes(batch.column(1))):
                tokens = np.array(coder.encode_ordinary(text or ""), np.int64)
                totals.append(len(tokens))
                if len(raw):
                    lines = np.flatnonzero(np.frombuffer(raw, np.uint8) == 10) + 1
                    lines = lines if len(lines) and lines[-1] == len(raw) else np.append(lines, len(raw))
                    ends.append(lines)
                    counts.append(section_counts(np.cumsum(sizes[tokens]), lines, rule))
                offsets.append(offsets[-1] + (len(ends[-1]) if len(raw) else 0))
            none = [np.zeros(0, np.int64)]
            sections = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(ends or none), pa.int64()), pa.array(np.concatenate(counts or none), pa.int64())],
                ["end", "n_tokens"],
            )
            yield pa.record_batch({
                "id": batch.column(0), "n_tokens": pa.array(totals, pa.int64()),
                "sections": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), sections),
            })

    return run


def token_counts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text", rule: str = "start") -> DataFrame:
    """Tokens of every document and of each of its lines.

    Returns ``id_col, n_tokens, sections``: for each line, its line break
    included, the byte at which it ends and its tokens, which add up to
    ``n_tokens``. ``rule`` says where a token across a line end counts. Null and
    empty texts have no tokens and no sections. ``vocabulary_file`` holds ranks
    of a byte-level BPE and is read by the driver. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _count(vocabulary, rule), f"id {kind}, n_tokens bigint, sections array<struct<end:bigint,n_tokens:bigint>>"
    ).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and of its lines in the vocabulary for many languages."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_counts(read(spark, tables_dir, "documents"), file)
