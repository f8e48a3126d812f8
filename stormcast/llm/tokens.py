"""Token ids of whole texts, with the ids of recurring words and their pieces remembered.

None of the tokenizers used here joins characters across the start of a word
that follows a single space. So a text's ids are those of its space-separated
parts in a row, and each distinct part needs to be encoded once per worker. A
text where that does not hold (a part is empty or begins with white space, or the
text has one of the tokenizer's added tokens) is encoded as a whole.

A new part is mostly a known word with other punctuation. It is cut into runs of
letters and of punctuation, between which these tokenizers cut too, and a new run
of letters goes straight to the tokenizer's merges.
"""

from __future__ import annotations

import os
import re
import struct

from pyspark import Broadcast
from pyspark.sql import SparkSession

# ASCII and Latin-1 letters, ASCII punctuation but for the apostrophe, or one line break.
_RUN = r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+|[!-&(-/:-@\[-`{-~]+|\n(?!\s)"
_LETTERS = "".join(c for c in map(chr, range(0x100)) if re.fullmatch(_RUN, c) and c.isalpha())


class _WholeText(Exception):
    """The text cannot be encoded part by part."""


class _Runs(dict):
    """Ids of runs of letters or punctuation, which may follow a space; a bounded number is kept."""

    def __init__(self, tokenizer, whole, limit: int) -> None:
        super().__init__()
        self.model, self.whole, self.limit = tokenizer.model, whole, limit
        spell = lambda text: "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text))
        # How the tokenizer spells each letter, and a space before one, for its merges.
        self.spelling = {ord(letter): spell(letter) for letter in _LETTERS}
        self.space = spell(" a")[:-1]
        self.direct = all(self._merged(text) == whole(text) for text in (_LETTERS, " " + _LETTERS))

    def _merged(self, run: str) -> bytes:
        word = run.translate(self.spelling)
        ids = [token.id for token in self.model.tokenize(self.space + word[1:] if run[0] == " " else word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, run: str) -> bytes:
        ids = self._merged(run) if self.direct and run[-1].isalpha() else self.whole(run)
        if len(self) < self.limit:
            self[run] = ids
        return ids


class _Parts(dict):
    """Ids (little-endian 32-bit) of parts that follow a space; a bounded number is kept."""

    def __init__(self, runs: _Runs, limit: int) -> None:
        super().__init__()
        self.runs, self.limit = runs, limit
        self.cut = re.compile(_RUN).findall

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise _WholeText
        runs = self.cut(part)
        if "".join(runs) == part:
            ids = self.runs[" " + runs[0]] + b"".join(map(self.runs.__getitem__, runs[1:]))
        else:
            ids = self.runs.whole(" " + part)
        if len(self) < self.limit:
            self[part] = ids
        return ids


class TextEncoder:
    """Encodes texts exactly as a tokenizer of the ``tokenizers`` library, given as JSON, without adding special tokens."""

    def __init__(self, tokenizer_json: str, limit: int = 600_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts = _Parts(_Runs(self.tokenizer, self.whole, limit), limit)

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers; null counts as empty."""
        text = text or ""
        if any(token in text for token in self.added):
            return self.whole(text)
        first, *rest = text.split(" ")
        try:
            return self.whole(first) + b"".join(map(self.parts.__getitem__, rest))
        except _WholeText:
            return self.whole(text)


_ENCODERS: dict[int, TextEncoder] = {}


def worker_encoder(tokenizer: Broadcast) -> TextEncoder:
    """This worker process's encoder, which keeps its words from task to task."""
    key = hash(tokenizer.value)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer.value)
    return _ENCODERS[key]


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's content, sent to the executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
