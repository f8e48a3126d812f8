"""Classes of lines that repeat each other, exactly or nearly, by an exact set-similarity join.

A line is its set of words. Two sets with Jaccard similarity t or more share a
word among the rarest few of each (the prefix filter). So every line is filed
under those words only, and lines filed together are compared if their sizes,
the places of the shared word and a 128-bit parity map leave room for enough
common words. Under a very frequent word too many lines would meet; there they
have to share a second word as well. None of these filters loses a similar pair.
What passes is verified on the whole sets.

Similar lines are linked, and linked lines form a class. In a large family of
near copies every pair would meet, so its lines are first compared with the
earliest one that has two of their prefix words next to each other in the order
of rarity. Lines joined that way are in one class already, and only pairs that
can join more are compared after that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from stormcast.llm.components import connected_components
from stormcast.llm.membership import key_bitmap, likely_members, with_mark
from stormcast.llm.storage import stored_table
from stormcast.llm.words import mix64, span_hashes

_COUNT_BITS = 20        # words share 2**20 counters, so the table of counts has a fixed size
_RARITY_BITS = 12       # counts beyond this range are ties, ordered by hash
_SORTED_LINES = 1 << (63 - 32 - _RARITY_BITS)  # lines whose number fits a 64-bit key beside rarity and word
_COMMON = 64            # a word found so often may be that of a line with many near copies
_FAMILY_KEYS = 3        # places per line where it may meet the first of its near copies
_FAMILY = 16            # smaller families are compared pair by pair
_FREQUENT = (1 << _RARITY_BITS) - 1  # lines that share a word so frequent must share another prefix word
_KEY_BITS = 48          # of an entry: the key under which a line is filed; the place of its word is above them
_LONG = 256             # longer lines have too many pairs of prefix words and are filed under single ones
_CHUNK = 1 << 18        # bytes of text handled at once, so that their arrays stay in the processor's cache


class _LineWords:
    """Words of the lines of some texts, in order: ``word`` has 32-bit hashes, ``line`` numbers lines over all texts.

    ``doc`` and ``number`` tell a line's text and its place there.
    """

    def __init__(self, texts: list[str | None]) -> None:
        parts = [(text or "").encode("utf-8", "replace").lower() for text in texts]
        lines = np.array([part.count(b"\n") + 1 for part in parts])
        first = np.cumsum(lines) - lines
        self.doc = np.repeat(np.arange(len(parts)), lines)
        self.number = np.arange(len(self.doc)) - np.repeat(first, lines)
        joined = b"\n".join(parts)
        data = np.frombuffer(joined, np.uint8)
        blank = np.concatenate(([True], (data == 32) | ((data >= 9) & (data <= 13)), [True]))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.line = np.searchsorted(np.flatnonzero(data == 10), starts)
        self.word = (span_hashes(joined, starts, ends) >> np.uint64(32)).astype(np.int64)

    def by_rarity(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, rarity and hash of each line's distinct words, sorted in this order."""
        rarity = np.minimum(counts[self.word >> (32 - _COUNT_BITS)], (1 << _RARITY_BITS) - 1)
        lines, sorted_keys = [], []
        for first in range(0, len(self.doc), _SORTED_LINES):
            part = slice(*np.searchsorted(self.line, (first, first + _SORTED_LINES)))
            keys = np.sort(((self.line[part] - first) << (32 + _RARITY_BITS)) | (rarity[part] << 32) | self.word[part])
            keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
            lines.append((keys >> (32 + _RARITY_BITS)) + first)
            sorted_keys.append(keys)
        keys = np.concatenate(sorted_keys)
        return np.concatenate(lines), (keys >> 32) & ((1 << _RARITY_BITS) - 1), keys & 0xFFFFFFFF


def _chunks(texts: list[str | None]):
    """Slices of ``texts`` of about ``_CHUNK`` bytes."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _CHUNK:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each of 2**20 hash classes occur, over all documents."""
    pages = 64

    def count(batches):
        total = np.zeros(1 << _COUNT_BITS, np.int64)
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for part in _chunks(texts):
                np.add.at(total, _LineWords(texts[part]).word >> (32 - _COUNT_BITS), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(pages), pa.int32()), pa.array([x.tobytes() for x in total.reshape(pages, -1)])],
            names=["page", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"page": table["page"][:1], "counts": pa.array([total.tobytes()])})

    rows = (docs.select("text").mapInArrow(count, "page int, counts binary")
            .groupBy("page").applyInArrow(add, "page int, counts binary").orderBy("page").collect())
    if not rows:
        return np.zeros(1 << _COUNT_BITS, np.int64)
    return np.concatenate([np.frombuffer(row["counts"], np.int64) for row in rows])


def _filing_keys(word: np.ndarray, rarity: np.ndarray, place: np.ndarray, size: np.ndarray, prefix: np.ndarray,
                 skipped: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words the lines are filed under, in order, and the entries for it: key and place.

    A frequent word is joined with each later word up to one place beyond the
    prefix: two similar lines also have their second common word there. Lines
    that may be similar to one of more than ``_LONG`` words, or with only one
    word in common, are filed under the frequent word alone too.
    """
    inside = (place >= skipped) & (place < prefix)
    frequent = inside & (rarity >= _FREQUENT)
    single = np.flatnonzero(inside & ~frequent)
    alone = np.flatnonzero(frequent & ((100 * size > percent * _LONG) | (prefix == size)))
    first = np.flatnonzero(frequent & (size <= _LONG))
    after = prefix[first] - place[first]
    left = np.repeat(first, after)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(after) - after, after)
    within = right < len(word)
    within[within] &= place[right[within]] > place[left[within]]
    left, right = left[within], right[within]
    at = np.concatenate([single, alone, left])
    both = mix64((word[left] << 32) | word[right]) >> np.uint64(64 - _KEY_BITS)
    keys = np.concatenate([word[single], word[alone] + (1 << 32), both.astype(np.int64)])
    order = np.argsort(at, kind="stable")
    at = at[order]
    return at, keys[order] | (np.minimum(place[at], (1 << (63 - _KEY_BITS)) - 1) << _KEY_BITS)


def line_sets(docs: DataFrame, percent: int) -> DataFrame:
    """Every line with a word: ``doc``, ``line``, ``size``, ``set_key``, parity map and prefix.

    ``filed`` has the entries under which the line can meet others; ``family``
    has keys of neighbouring common words in the prefix.
    """
    shared = docs.sparkSession.sparkContext.broadcast(word_counts(docs))

    def describe(batches):
        counts = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _chunks(texts):
                found = _LineWords(texts[part])
                line, rarity, word = found.by_rarity(counts)
                if not len(line):
                    continue
                starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                lines, sizes = line[starts], np.diff(np.append(starts, len(line)))
                at = np.repeat(np.arange(len(lines)), sizes)
                place = np.arange(len(line)) - starts[at]
                prefix = sizes - (percent * sizes + 99) // 100 + 1
                skipped = np.minimum(np.add.reduceat((rarity <= 1).astype(np.int64), starts), prefix)
                bits = np.uint64(1) << (word & 63).astype(np.uint64)
                parities = [np.bitwise_xor.reduceat(np.where((word & 64) == half, bits, np.uint64(0)), starts).view(np.int64)
                            for half in (0, 64)]
                keys = np.add.reduceat(mix64(word + 1), starts).view(np.int64)
                keyed, filed = _filing_keys(word, rarity, place, sizes[at], prefix[at], skipped[at], percent)
                paired = np.flatnonzero((place < prefix[at]) & (place >= np.maximum(prefix[at] - _FAMILY_KEYS, 1))
                                        & (rarity >= _COMMON))
                family = mix64((word[paired - 1] << 32) | word[paired]).view(np.int64)
                lists = lambda chosen, values: pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.bincount(at[chosen], minlength=len(lines)))).astype(np.int32)),
                    pa.array(values))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(found.doc[lines] + part.start)),
                     *[pa.array(x.astype(np.int32)) for x in (found.number[lines], sizes)],
                     pa.array(keys), *map(pa.array, parities),
                     lists(keyed, filed), lists(paired, family)],
                    names=["doc", "line", "size", "set_key", "map_a", "map_b", "filed", "family"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(
        describe, f"doc {kind}, line int, size int, set_key long, map_a long, map_b long, filed array<long>, "
                  "family array<long>")


def _may_match(percent: int) -> Column:
    """Whether the sets ``x`` and ``y`` can be similar enough, by their sizes and parity maps."""
    x, y = (lambda name, side=side: F.col(f"{side}.{name}") for side in "xy")
    apart = F.bit_count(x("map_a").bitwiseXOR(y("map_a"))) + F.bit_count(x("map_b").bitwiseXOR(y("map_b")))
    sizes = (100 * x("size") >= percent * y("size")) & (100 * y("size") >= percent * x("size"))
    return sizes & _enough(x("size") + y("size") - apart, 2, percent)


def _enough(common: Column, times: int, percent: int) -> Column:
    """Whether ``x`` and ``y`` are similar if they have ``common`` / ``times`` words in common."""
    return (100 + percent) * common.cast("long") >= times * percent * (F.col("x.size") + F.col("y.size")).cast("long")


def _words_of(sets: DataFrame, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``set_key``, ``at`` (first line) and ``words`` (packed hashes) of the ``set_key`` in ``sets``, read from the texts."""
    here = F.struct("doc", "line")
    wanted = stored_table(likely_members(lines.select("set_key", "doc", "line"), sets, "set_key")
                          .groupBy("set_key").agg(F.min(here).alias("at"))
                          .join(sets.distinct(), "set_key", "left_semi")
                          .groupBy("at.doc").agg(F.collect_list(F.struct("set_key", "at.line")).alias("wanted")))

    def read(batches):
        for batch in batches:
            rows = []
            for i, (text, chosen) in enumerate(zip(batch["text"].to_pylist(), batch["wanted"].to_pylist())):
                found = _LineWords([text])
                for x in chosen:
                    words = np.unique(found.word[slice(*np.searchsorted(found.line, (x["line"], x["line"] + 1)))])
                    if len(words) and _set_key(words) == x["set_key"]:  # else another text with the same id has the line
                        rows.append((i, x["set_key"], x["line"], words.astype("<u4").tobytes()))
            owner, keys, numbers, packed = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), batch["doc"].take(pa.array(owner, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(packed, pa.binary())], names=["set_key", "doc", "line", "words"])

    kind = docs.schema["doc"].dataType.simpleString()
    return (likely_members(docs, wanted, "doc").join(wanted, "doc").select("doc", "text", "wanted")
            .mapInArrow(read, f"set_key long, doc {kind}, line int, words binary")
            .dropDuplicates(["set_key"]).select("set_key", here.alias("at"), "words"))


def _set_key(words: np.ndarray) -> int:
    """Key of a set of word hashes, whatever their order."""
    return int(mix64(words + 1).sum(dtype=np.uint64).view(np.int64))


def _similarities(batches):
    """Per pair, the number of words in both sets and in either."""
    for batch in batches:
        common, either = [], []
        for later, earlier in zip(batch["later_words"].to_pylist(), batch["earlier_words"].to_pylist()):
            a, b = np.frombuffer(later, "<u4"), np.frombuffer(earlier, "<u4")
            common.append(len(np.intersect1d(a, b, assume_unique=True)))
            either.append(len(a) + len(b) - common[-1])
        yield pa.RecordBatch.from_arrays([batch["later"], batch["earlier"], batch["match"], pa.array(common, pa.int32()),
                                          pa.array(either, pa.int32())], names=["later", "earlier", "match", "common", "either"])


def _links(pairs: DataFrame, docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar: ``later``, ``earlier``, ``match`` (the earlier line), ``similarity``."""
    pairs = stored_table(pairs.distinct())
    sets = stored_table(_words_of(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), docs, lines))
    place = sets.schema["at"].dataType.simpleString()
    a, b = (sets.select(F.col("set_key").alias(x), F.struct("at", "set_key", "words").alias(f"{x}_set")) for x in "ab")
    later, earlier = F.greatest("a_set", "b_set"), F.least("a_set", "b_set")
    return stored_table(
        pairs.join(a, "a").join(b, "b")
        .select(later.set_key.alias("later"), earlier.set_key.alias("earlier"), earlier["at"].alias("match"),
                later.words.alias("later_words"), earlier.words.alias("earlier_words"))
        .mapInArrow(_similarities, f"later long, earlier long, match {place}, common int, either int")
        .where(100 * F.col("common") >= percent * F.col("either"))
        .select("later", "earlier", "match", (F.col("common") / F.col("either")).alias("similarity")))


def _family_pairs(lines: DataFrame, percent: int) -> DataFrame:
    """Lines of large families, each with the first line that has a family key of it."""
    keyed = lines.select("set_key", "doc", "line", "size", "map_a", "map_b", F.explode("family").alias("key"))
    large = stored_table(keyed.groupBy("key").count().where(F.col("count") >= _FAMILY).select("key"))
    members = likely_members(keyed, large, "key").join(large, "key")
    first = members.groupBy("key").agg(F.min(F.struct("doc", "line", "set_key", "size", "map_a", "map_b")).alias("y")).select("key", "y.*")
    return (members.alias("x").join(first.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.set_key") != F.col("y.set_key"))
                                    & _may_match(percent)).select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")))


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that repeat others: all lines of each class of similar lines but its first.

    Lines are compared as sets of words (A-Z lower-cased, split at ASCII white
    space); similar means 100 * |common| >= ``percent`` * |union|. A class has
    all lines that similar lines connect, in any document. Its first line has
    the smallest ``id_col``, then the smallest line number.

    Returns ``id_col``, ``line`` (from 0), ``match_id``, ``match_line`` and
    ``similarity`` (an earlier line similar to this one; null if only later ones
    connect it), ``class_id`` and ``class_line`` (the first line of its class).
    Lines without words, null texts and rows without an id are in no class.
    Words are told apart by 32-bit hashes.
    """
    docs = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")))
    lines = stored_table(line_sets(docs, percent))
    here = F.struct("doc", "line")

    firsts = lines.groupBy("set_key").agg(F.min(here).alias("first"), F.count("*").alias("n"))
    near = _links(_family_pairs(lines, percent), docs, lines, percent)
    families = stored_table(connected_components(near, "later", "earlier")
                            .join(near.select(F.col("later").alias("id")).distinct(), "id", "left_semi")
                            .select(F.col("id").alias("set_key"), F.col("component_id").alias("family")))
    # One line with each set of words stands for all of them. Only sets that several lines may have are gathered.
    sets = lines.select("set_key", "size", "map_a", "map_b", "filed")
    copied = key_bitmap(firsts.where("n > 1"), F.col("set_key"))
    marked = with_mark(sets, F.col("set_key"), copied, "copied")
    several = (marked.where("copied").groupBy("set_key").agg(F.min(F.struct("size", "map_a", "map_b", "filed")).alias("set"))
               .select("set_key", "set.*"))
    # Both sides of the join are the same rows, so that they are shuffled once.
    entries = (marked.where("not copied").drop("copied").unionByName(several).join(families, "set_key", "left")
               .select("family", "size", "set_key", "map_a", "map_b", F.explode("filed").alias("entry")))
    key, place = (lambda side: F.col(f"{side}.entry").bitwiseAND(F.lit((1 << _KEY_BITS) - 1)),
                  lambda side: F.shiftright(f"{side}.entry", _KEY_BITS))
    room = _enough(F.least(F.col("x.size") - place("x"), F.col("y.size") - place("y")), 1, percent)
    apart = F.coalesce(F.col("x.family") != F.col("y.family"), F.lit(True))
    others = _links(entries.alias("x").join(entries.alias("y"), (key("x") == key("y")) & (F.col("x.set_key") < F.col("y.set_key"))
                                            & room & _may_match(percent) & apart)
                    .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")), docs, lines, percent)

    links = near.unionByName(others)
    members = connected_components(links, "later", "earlier").withColumnRenamed("id", "set_key")
    best = links.groupBy(F.col("later").alias("set_key")).agg(F.min(F.struct("match", "similarity")).alias("best"))
    known = stored_table(firsts.join(members, "set_key", "left").join(best, "set_key", "left")
                         .where("n > 1 or component_id is not null").drop("n"))
    classes = known.where("component_id is not null").groupBy("component_id").agg(F.min("first").alias("class"))
    known = known.join(classes, "component_id", "left").withColumn("class", F.coalesce("class", "first"))
    copy = here > F.col("first")
    match = F.when(copy, F.col("first")).otherwise(F.col("best.match"))
    return (lines.select("doc", "line", "set_key").join(known, "set_key").where(here > F.col("class"))
            .select(F.col("doc").alias(id_col), "line", match["doc"].alias("match_id"), match["line"].alias("match_line"),
                    F.when(copy, 1.0).otherwise(F.col("best.similarity")).alias("similarity"),
                    F.col("class.doc").alias("class_id"), F.col("class.line").alias("class_line")))
