"""Token ids of whole documents inside a task, for operators that pack them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from stallwatch.llm.bpe import BacktrackingBpe, byte_symbols, split_pattern
from stallwatch.llm.tasks import column_rows, worker_cached

# The fast encoder's pattern matching gives up on white space that is much longer.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")


def byte_level_encoding(spec: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the tokenizers library's JSON format, as a fast encoder."""
    model, symbols = json.loads(spec), byte_symbols()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(symbols[c] for c in name): i for name, i in model["model"]["vocab"].items() if name not in special}
    return tiktoken.Encoding("byte-level", pat_str=split_pattern().pattern, mergeable_ranks=ranks,
                             special_tokens=special)


def document_ids(batches: Iterator[pa.RecordBatch], shared: dict, end_id: int) -> Iterator[tuple]:
    """``(key, ids)`` of each (key, text) row: the text's ids (none if null), then ``end_id``."""
    encoding = worker_cached(shared, "encoding", lambda s: byte_level_encoding(s["spec"]))
    end = np.array([end_id], dtype=np.uint32)
    for key, text in column_rows(batches):
        if len(text or "") >= LONG_SPACE and LONG_SPACES.search(text):
            bpe = worker_cached(shared, "bpe", lambda s: BacktrackingBpe(json.loads(s["spec"])))
            ids = np.frombuffer(bpe.encode(text), dtype="<u4")
        else:
            ids = encoding.encode_to_numpy(text or "", allowed_special="all")
        yield key, np.concatenate([ids, end]).astype("<u4", copy=False)
