"""Token counts per section, from one encoding of the whole document.

Encoding sections apart would give other tokens at their edges.  Here a document
is encoded once, the tokens' byte spans are joined with the sections' spans, and
a token that crosses an edge goes to one section by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodestar.llm.scratch import texts_by_id
from lodestar.llm.tokens import Encoder

RULES = ("start", "most")


def attribute(ends: np.ndarray, edges: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens per section, for token ends and section ends in one text.

    ``start``: a token belongs where its first byte lies.  ``most``: where most
    of its bytes lie, the earlier section on a tie.  Both lists ascend and end
    with the text, so every token counts once.
    """
    starts = np.concatenate([[0], ends[:-1]])
    own = np.searchsorted(edges, starts, side="right")
    if rule == "most":
        crossing = np.flatnonzero(edges[own] < ends)
        for i in crossing:
            last = np.searchsorted(edges, ends[i], side="left")
            cuts = np.clip(edges[own[i]:last + 1], starts[i], ends[i])
            own[i] += int(np.argmax(np.diff(np.concatenate([[starts[i]], cuts]))))
    return np.bincount(own, minlength=len(edges))


def tokens_by_section(docs: DataFrame, vocabulary: str, separator: str = "\n",
                      rule: str = "start") -> DataFrame:
    """One row per section: ``doc_id``, ``section`` (from 0), ``start``, ``end`` and ``n_tokens``.

    Needs ``doc_id`` and ``text``.  A section ends with its ``separator``, or
    with the text; positions count bytes.  A document's counts add up to the
    tokens of its whole text.  A null or empty text has one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    mark = separator.encode()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            held = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                sizes = [len(x) + len(mark) for x in text.encode().split(mark)]
                edges = np.cumsum(sizes)
                edges[-1] -= len(mark)
                if len(edges) > 1 and edges[-1] == edges[-2]:
                    edges = edges[:-1]   # the text ends with a separator
                counts = np.zeros(1, np.int64)
                if text:
                    counts = attribute(np.cumsum(encoder.widths[encoder.encode(text)]), edges, rule)
                held.append((np.full(len(edges), doc_id.as_py()), np.arange(len(edges)),
                             np.concatenate([[0], edges[:-1]]), edges, counts))
            if held:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c), pa.int64()) for c in zip(*held)],
                    names=["doc_id", "section", "start", "end", "n_tokens"])

    return (texts_by_id(docs)
            .mapInArrow(scan, "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint"))
