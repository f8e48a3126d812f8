"""SentencePiece encoding that keeps each piece's place in the original text.

The model's normalisation is repeated here with alignment: at each place the
longest prefix found in the compiled character map is replaced by its normal
form, and every byte written remembers the source byte it came from. Pieces,
which cut up the normalised text, are projected back through that record.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_SPACE = "▁".encode()  # how normalised text writes a space
_BETWEEN_WORDS = re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")
_ODD_SPACES = r"^$|^ | $|  |▁"  # texts that are more than words with a space between them
_DIGEST = "n_tokens long, n_bytes long, ids_sha256 string, decoded_sha256 string"


class CharacterMap:
    """Longest-prefix lookup in a compiled character map (a double-array trie and its normal forms)."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.forms = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and normal form of the longest entry that ``text`` has at ``at``."""
        if not self.units:
            return None
        found, node = None, self._child(0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child(node)
            if unit >> 8 & 1:  # an entry ends here; its value is the form's offset
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.forms[start:self.forms.index(0, start)]
        return found

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return unit >> 10 << ((unit & 0x200) >> 6)


class PieceEncoder:
    """A SentencePiece model with offsets.

    Long texts are encoded in sections of about ``section`` characters. Words
    that recur within about ``together`` bytes of texts are encoded once.
    """

    def __init__(self, model: bytes, section: int = 1 << 15, together: int = 8 << 20) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_proto=model)
        parsed = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, self.map = parsed.normalizer_spec, CharacterMap(parsed.normalizer_spec.precompiled_charsmap)
        self.suffix = parsed.trainer_spec.treat_whitespace_as_suffix
        # Texts can be cut between words if no piece goes on into the next word.
        marks = [piece.piece.lstrip("▁") for piece in parsed.pieces]
        self.by_word = (self.rules.add_dummy_prefix and not self.suffix and self.rules.escape_whitespaces
                        and not self.map.units and not any("▁" in x or " " in x for x in marks))
        self.section, self.together = section, together
        # Bytes of normalised text that each piece stands for; 0 where only the text tells.
        self.sizes = np.array([0 if piece.type == piece.UNKNOWN else 1 if piece.type == piece.BYTE
                               else len(piece.piece.encode()) for piece in parsed.pieces], np.int32)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised text, and for each of its bytes and its end the offset of the source byte."""
        source, mark = text.encode("utf-8", "replace"), _SPACE if self.rules.escape_whitespaces else b" "
        spare = self.rules.remove_extra_whitespaces and "" in text.replace("▁", " ").split(" ")
        if self.map.units or spare:
            out, origin = self._rewritten(source, mark)
        else:  # only spaces are written otherwise
            widths = np.where(np.frombuffer(source, np.uint8) == 32, len(mark), 1)
            out, origin = source.replace(b" ", mark), np.repeat(np.arange(len(source)), widths)
        ends = [len(source)]
        if self.rules.add_dummy_prefix and out:
            if self.suffix:
                out, ends = out + mark, ends * (len(mark) + 1)
            else:
                out, origin = mark + out, np.concatenate([np.repeat(origin[:1], len(mark)), origin])
        return out, np.concatenate([origin, ends])

    def _rewritten(self, source: bytes, mark: bytes) -> tuple[bytes, np.ndarray]:
        """``source`` by the character map and without spare spaces, and the offset that each byte comes from."""
        out, origin, at = bytearray(), [], 0

        def put(form: bytes, start: int) -> None:
            for byte in form:
                if byte != 32:
                    out.append(byte)
                    origin.append(start)
                elif not self.rules.remove_extra_whitespaces or (out and not out.endswith(mark)):
                    out.extend(mark)
                    origin.extend([start] * len(mark))

        while at < len(source):
            length, form = self.map.longest(source, at) or (self._character(source, at), None)
            if form is None:
                form = source[at:at + length]
                if form == b" ":
                    put(form, at)
                else:
                    out.extend(form)
                    origin.extend(range(at, at + length))
            else:
                put(form, at)
            at += length
        if self.rules.remove_extra_whitespaces:
            while out.endswith(mark):
                del out[-len(mark):], origin[-len(mark):]
        return bytes(out), np.array(origin, np.int64)

    @staticmethod
    def _character(source: bytes, at: int) -> int:
        return 1 if source[at] < 0xC0 else 2 if source[at] < 0xE0 else 3 if source[at] < 0xF0 else 4

    def whole(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and where in the source's bytes each piece begins, with the end of the last."""
        ids, (normal, origin) = self.model.encode(text, out_type="numpy"), self.normalise(text)
        sizes = self.sizes[ids]
        if not sizes.all():
            pieces = self.model.encode(text, out_type=str)
            sizes = [size or len(piece.encode()) for size, piece in zip(sizes.tolist(), pieces)]
        stops = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        if stops[-1] != len(normal):
            raise ValueError("pieces do not cover the normalised text")
        return ids, origin[stops]

    def _sections(self, text: str) -> Iterator[str]:
        """``text`` cut at single spaces, which are left out."""
        start = 0
        while self.by_word and (space := _BETWEEN_WORDS.search(text, start + self.section)):
            yield text[start:space.start()]
            start = space.end()
        yield text[start:]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Like ``whole``, with memory for one section at a time; null counts as empty."""
        (ids, bounds), *others = map(self.whole, self._sections(text or ""))
        if not others:
            return ids, bounds
        parts = [bounds]
        for _, more in others:  # the space before a section belongs to its first piece
            parts.append(more[1:] + parts[-1][-1] + 1)
        return np.concatenate([ids, *[found for found, _ in others]]), np.concatenate(parts)

    def encode_all(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``encode`` of every text."""
        lots = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)) // self.together
        edges = [0, *(np.flatnonzero(np.diff(lots)) + 1).tolist(), len(texts)]
        for start, stop in pairwise(edges):
            yield from self._encode_lot(texts.slice(start, stop - start))

    def _encode_lot(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        odd = pc.fill_null(pc.match_substring_regex(texts, _ODD_SPACES), True) if self.by_word else pa.repeat(True, len(texts))
        words = pc.split_pattern(texts.filter(pc.invert(odd)), " ")
        found = words.flatten().dictionary_encode()
        pieces = self._pieces_of(found.dictionary).take(found.indices)
        ids, sizes = (pieces.flatten().field(name).to_numpy() for name in ("id", "size"))
        spans = pairwise(pieces.offsets.to_numpy()[words.offsets.to_numpy()].tolist())
        for text, alone in zip(texts, odd.to_pylist()):
            if alone:
                yield self.encode(text.as_py())
            else:
                own = slice(*next(spans))
                bounds = np.cumsum(np.concatenate([[0], sizes[own]]), dtype=np.int64)
                bounds[1:] -= 1  # no space stands before the first word
                yield ids[own], bounds

    def _pieces_of(self, words: pa.Array) -> pa.ListArray:
        """Per word its pieces: their ids, and how many source bytes each stands for with a space before the word."""
        ids, bounds = self.encode(" ".join(words.to_numpy(zero_copy_only=False)))
        sizes = np.diff(bounds).astype(np.int32)
        sizes[:1] += 1
        ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1) - 1
        edges = np.concatenate([[0], np.searchsorted(bounds[:-1], ends)]).astype(np.int32)
        return pa.ListArray.from_arrays(edges, pa.StructArray.from_arrays([pa.array(ids), pa.array(sizes)], ["id", "size"]))


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoded(docs: DataFrame, model_path: str, id_col: str, text_col: str, schema: str, columns) -> DataFrame:
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        key = hash(shared.value)
        if key not in _ENCODERS:
            _ENCODERS[key] = PieceEncoder(shared.value)
        encoder = _ENCODERS[key]
        for batch in batches:
            rows = [columns(encoder, ids, bounds) for ids, bounds in encoder.encode_all(batch.column(1))]
            names = list(rows[0]) if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array([row[name] for row in rows]) for name in names]],
                    names=[id_col, *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, {schema}")


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text as the sentencepiece library gives them, with original byte spans.

    ``ids`` end with the end id. ``bounds`` has one more entry than there are
    pieces: piece ``i`` stands for the UTF-8 bytes ``bounds[i]`` to
    ``bounds[i + 1]`` of the text. Null and empty texts have only the end id.
    """
    def columns(encoder: PieceEncoder, ids: np.ndarray, bounds: np.ndarray) -> dict:
        return {"ids": np.append(ids, np.int32(encoder.model.eos_id())), "bounds": bounds}

    return _encoded(docs, model_path, id_col, text_col, "ids array<int>, bounds array<long>", columns)


def piece_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Checksums of what ``encode_pieces`` gives and of the text decoded from it, per document.

    ``n_tokens`` includes the end id; ``n_bytes`` is where the last piece ends
    in the source; ``ids_sha256`` is of the decimal ids joined by spaces.
    """
    def columns(encoder: PieceEncoder, found: np.ndarray, bounds: np.ndarray) -> dict:
        ids = [*found.tolist(), encoder.model.eos_id()]
        return {"n_tokens": len(ids), "n_bytes": int(bounds[-1]),
                "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                "decoded_sha256": hashlib.sha256(encoder.model.decode(ids).encode()).hexdigest()}

    return _encoded(docs, model_path, id_col, text_col, _DIGEST, columns)
