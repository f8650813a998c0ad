"""Token counts of texts by a byte-level BPE vocabulary file.

Most words of a text are one token each. For every vocabulary string the tokenizer itself proves
once whether it encodes alone as a single token; pre-tokens equal to such a string count as one
without any merging. Only the other distinct pre-tokens go through the merge rules, once each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging: contractions, letters, digits, other signs and
#: white space, each with the space before it. No merge crosses a split.
PRE_TOKENS = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
#: Outside these characters Python may class a character otherwise than the tokenizer does, which
#: then splits the text itself.
OTHER_CLASSES = re.compile("[^\x00-\x1b\x20-\u0557]")
#: Distinct merged pre-tokens that a worker remembers; beyond it, it starts afresh.
MEMORY = 1_000_000


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        added.sort(key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        strings = self.tokenizer.decode_batch(
            [[i] for i in range(self.tokenizer.get_vocab_size(with_added_tokens=False))], skip_special_tokens=False
        )
        strings = [s for s in dict.fromkeys(strings) if s and s not in added and "�" not in s]
        self.whole = {s for s, n in zip(strings, self._merge(strings)) if n == 1}
        self.known = dict.fromkeys(self.whole, 1)

    def _merge(self, pieces: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def _split(self, text: str) -> list[str]:
        if not OTHER_CLASSES.search(text):
            return PRE_TOKENS.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        specials, parts = 0, [text]
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            specials = len(parts) - 1
        pieces = [piece for part in parts for piece in self._split(part)]
        known = self.known
        if new := [p for p in set(pieces) if p not in known]:
            if len(known) > MEMORY:
                known = self.known = dict.fromkeys(self.whole, 1)
                new = [p for p in set(pieces) if p not in known]
            known.update(zip(new, self._merge(new)))
        return specials + sum(map(known.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text: doc_id, n_bytes, n_tokens and whether they exceed ``limit``.

    One row for each input row, repeated ids and NULL ids included. A NULL text counts as empty:
    0 bytes and 0 tokens. Begin and end tokens are not added; special strings inside a text count
    as the tokenizer file has it. Columns other than doc_id and text are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _counter(model.value)
        for batch in batches:
            texts = batch.column("text")
            tokens = [counter.count(t.as_py() or "") for t in texts]
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
