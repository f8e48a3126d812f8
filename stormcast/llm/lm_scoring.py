"""Probability of every text under an n-gram model of the corpus with deleted interpolation.

Counts of all n-grams of the training texts stay distributed. Texts are dealt into
blocks of bounded size. A block sends each distinct n-gram of its texts once, with
how often it trains on it, to the bucket of that n-gram's hash; the bucket adds up
all blocks' counts and answers every block. A frequent word is thus one entry a
block, however often it occurs, and no table of n-grams is gathered in one place.

A part of the training texts is set aside when the n-grams' maximum-likelihood
estimates are mixed: expectation-maximisation finds the weights, by how often the
context was seen, under which that part is most probable given the rest. Texts are
then scored with the counts of all training texts.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stormcast.llm.words import mix64, span_hashes, word_bounds

_END = np.uint64(0x51F15E0D)       # stands for the end of a text, and for what precedes its first word
_NOWHERE = np.uint64(0x2545F491)   # context that no text has
_STEP = np.uint64(0x9FB21C651E98DF25)
_CONTEXTS = 48                     # frequency buckets: unseen, 1, 2-3, 4-7 and so on
_CELLS = 4                         # steps in which a probability doubles, for the weights' statistics
_ABSENT = -32768


@dataclass(frozen=True)
class InterpolatedModel:
    """``order`` words make the longest n-gram; one training text in ``aside`` is set aside for the weights.

    ``block_bytes`` of text are held by a task at once, with about twenty times
    that in arrays; more of it lets blocks repeat fewer n-grams.
    """

    order: int = 2
    aside: int = 10
    block_bytes: int = 12 << 20
    rounds: int = 60


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, their equal-ranking bytes side by side, compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words in a row, and each text's number of words."""
    counts, parts, words, size = np.zeros(len(texts), np.int64), [np.zeros(0, np.uint64)], [], 0
    for i, text in enumerate(texts):
        found = (text or "").encode("utf-8", "replace").lower().split()
        counts[i] = len(found)
        words += found
        size += len(text or "")
        if size > 1 << 19 or i == len(texts) - 1:
            joined = b" ".join(words)
            parts.append(span_hashes(joined, *word_bounds(joined)))
            words, size = [], 0
    return np.concatenate(parts), counts


class _Block:
    """N-grams of a block of texts.

    ``grams[k]`` has the one with ``k + 1`` words that ends at each token. The
    last bit tells single words from longer n-grams.
    """

    def __init__(self, texts: list[str | None], order: int) -> None:
        words, counts = _word_hashes(texts)
        self.sizes = counts + 1
        ends = np.cumsum(self.sizes) - 1
        self.firsts = ends - counts
        tokens = np.full(len(words) + len(texts), _END)
        within = np.ones(len(tokens), bool)
        within[ends] = False
        tokens[within] = words
        levels, context = [tokens | np.uint64(1)], tokens
        for level in range(1, order):
            before = self.previous(context, _END if level == 1 else _NOWHERE)
            context = mix64(before * _STEP + tokens)
            levels.append(context & ~np.uint64(1))
        self.grams = np.stack(levels)

    def previous(self, values: np.ndarray, first: int) -> np.ndarray:
        """Each token's predecessor in its text; ``first`` for first tokens."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.firsts] = first
        return out

    def counted(self, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams in order, and how often each occurs in the texts to ``learn`` from."""
        grams, counts = np.unique(self.grams, return_counts=True)
        others, times = np.unique(self.grams[:, np.repeat(~learn, self.sizes)], return_counts=True)
        counts[np.searchsorted(grams, others)] -= times
        return grams, counts

    def estimates(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per token: maximum-likelihood estimates by n-gram length, and the longest context's frequency bucket.

        ``counts`` are those of the distinct n-grams in order, which are given up
        here to save memory. The first estimate is a count still; estimates
        without a context are -1.
        """
        at = np.unique(self.grams, return_inverse=True)[1].reshape(self.grams.shape)
        del self.grams
        found = counts[at]
        shares, context = [found[0].astype(float)], np.full(found.shape[1], 0)
        for level in range(1, len(found)):
            end = found[0][self.sizes[0] - 1]  # as many texts begin as end
            context = self.previous(found[level - 1], end if level == 1 else 0)
            shares.append(np.where(context > 0, found[level] / np.maximum(context, 1), -1.0))
        return np.stack(shares), np.minimum(np.frexp(context.astype(float))[1] * (context > 0), _CONTEXTS - 1)


def _components(shares: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Probabilities to be mixed: uniform, then by n-gram length; -1 where there is none."""
    single = shares[:1] / tokens if tokens else np.full_like(shares[:1], -1.0)
    return np.concatenate([np.full_like(single, 1 / (distinct + 1)), single, shares[1:]])


def _mixture(weights: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each component's share of the mixed probability; weights are spread over the components that exist."""
    weights = np.where(parts >= 0, weights, 0.0)
    shares = weights / weights.sum(axis=0) * np.maximum(parts, 0.0)
    return shares, shares.sum(axis=0)


def fit_weights(contexts: np.ndarray, parts: np.ndarray, times: np.ndarray, rounds: int) -> np.ndarray:
    """Weights ``(component, context bucket)`` by expectation-maximisation.

    ``parts`` has a row per component and a column per kind of token, which
    occurs ``times`` times. One imagined token per component keeps every
    weight above zero.
    """
    weights = np.full((len(parts), _CONTEXTS), 1 / len(parts))
    for _ in range(rounds):
        shares, total = _mixture(weights[:, contexts], parts)
        expected = np.stack([np.bincount(contexts, times * share / total, _CONTEXTS) for share in shares]) + 1
        weights = expected / expected.sum(axis=0)
    return weights


def _requests(blocks: DataFrame, buckets: int, order: int) -> DataFrame:
    """Distinct n-grams of every block by bucket, with their counts in the texts to learn from and those set aside."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]

    def count(table: pa.Table) -> pa.Table:
        grams, n = _Block(table["text"].to_pylist(), order).counted(np.array(table["learn"].to_pylist(), bool))
        stops = [0, *np.searchsorted(grams, np.array(edges, np.uint64)), len(grams)]
        slices = [(b, slice(i, j)) for b, (i, j) in enumerate(itertools.pairwise(stops)) if j > i]
        deltas = np.diff(grams, prepend=np.uint64(0))
        for _, part in slices:
            deltas[part.start] = grams[part.start]
        return pa.table({"block": pa.array([table["block"][0].as_py()] * len(slices), pa.int32()),
                         "bucket": pa.array([b for b, _ in slices], pa.int32()),
                         "size": pa.array([s.stop - s.start for _, s in slices], pa.int64()),
                         "grams": pa.array([_packed(deltas[s]) for _, s in slices], pa.binary()),
                         "counts": pa.array([_packed(n[s]) for _, s in slices], pa.binary())})

    return blocks.groupBy("block").applyInArrow(count, "block int, bucket int, size long, grams binary, counts binary")


def _answers(requests: DataFrame, first_aside: int) -> DataFrame:
    """Total counts for the n-grams of each request, in its order: of texts not set aside, and of all.

    Every bucket also gives its number of training tokens and of distinct ones,
    likewise, on the row of one of its requests.
    """
    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks, sizes = np.array(table["block"]), np.array(table["size"])
        unpack = lambda name: [_unpacked(data, n) for data, n in zip(table[name].to_pylist(), sizes)]
        grams, at = np.unique(np.concatenate([np.cumsum(d, dtype=np.uint64) for d in unpack("grams")]), return_inverse=True)
        counts, main = np.concatenate(unpack("counts")), np.repeat(blocks < first_aside, sizes)
        every = np.bincount(at, counts, len(grams)).astype(np.int64)
        kept = np.bincount(at, counts * main, len(grams)).astype(np.int64)
        single = grams & np.uint64(1) == 1
        totals = [n for c in (kept, every) for n in (int(c[single].sum()), int(np.count_nonzero(c[single])))]
        parts = np.split(at, np.cumsum(sizes)[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "size": table["size"],
                         "kept": pa.array([_packed(kept[p]) if b >= first_aside else None for b, p in zip(blocks, parts)], pa.binary()),
                         "every": pa.array([_packed(every[p]) for p in parts], pa.binary()),
                         "totals": pa.array([totals] + [None] * (len(parts) - 1), pa.list_(pa.int64()))})

    return requests.groupBy("bucket").applyInArrow(
        add, "block int, bucket int, size long, kept binary, every binary, totals array<long>")


def _counts(answers: pa.Table, name: str) -> np.ndarray:
    answers = answers.sort_by("bucket")
    return np.concatenate([np.zeros(0, np.int64), *[_unpacked(data, n).astype(np.int64) for data, n in zip(
        answers[name].to_pylist(), answers["size"].to_pylist())]])


def _aside_statistics(aside: DataFrame, answers: DataFrame, order: int) -> DataFrame:
    """How often tokens set aside have each combination of estimates, in steps: a table of bounded size."""
    def tally(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({"cell": pa.array([], pa.list_(pa.int32())), "times": pa.array([], pa.int64())})
        shares, contexts = _Block(texts["text"].to_pylist(), order).estimates(_counts(found, "kept"))
        steps = np.where(shares > 0, np.round(_CELLS * np.log2(np.maximum(shares, 1e-300))), _ABSENT + (shares < 0))
        cells, times = np.unique(np.vstack([contexts, steps]).astype(np.int32), axis=1, return_counts=True)
        return pa.table({"cell": pa.array(cells.T.tolist(), pa.list_(pa.int32())), "times": pa.array(times, pa.int64())})

    return (aside.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(tally, "cell array<int>, times long").groupBy("cell").agg(F.sum("times").alias("times")))


def _fitted(statistics: DataFrame, answers: DataFrame, settings: InterpolatedModel) -> DataFrame:
    """One row: training tokens, distinct ones, and the mixture's weights."""
    names = ["kept_tokens", "kept_distinct", "tokens", "distinct"]
    totals = answers.where("totals is not null").agg(*[
        F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)).alias(c) for i, c in enumerate(names)])

    def fit(table: pa.Table) -> pa.Table:
        rows = [r for r in table.to_pylist() if r["cell"] is not None]
        cells = np.array([r["cell"] for r in rows], np.int64).reshape(-1, settings.order + 1).T
        shares = np.where(cells[1:] > _ABSENT + 1, 2.0 ** (np.maximum(cells[1:], -4000) / _CELLS), _ABSENT - cells[1:])
        n = {c: table[c][0].as_py() for c in names}
        parts = _components(shares, n["kept_tokens"], n["kept_distinct"])
        weights = fit_weights(cells[0], parts, np.array([r["times"] for r in rows], float), settings.rounds)
        return pa.table({"tokens": [n["tokens"]], "distinct": [n["distinct"]], "weights": [weights.ravel().tolist()]})

    # The statistics' size is bounded by their steps, so one task can hold them.
    return (totals.join(statistics, F.lit(True), "left").groupBy(F.lit(1).alias("all"))
            .applyInArrow(fit, "tokens long, distinct long, weights array<double>"))


def score_texts(docs: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text",
                settings: InterpolatedModel = InterpolatedModel()) -> DataFrame:
    """Log probability of every text under a model learned from the rows that meet the SQL condition ``learn``.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased; the end of a text counts as a token, null as an empty text.
    Returns one row per input row: ``id_col``, ``learned``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (sum of log10 probabilities by word frequency with one
    added to each count) and ``score`` (by the interpolated model). Unknown
    words share one place beside the known ones. Without training texts all
    words are unknown. Rows that repeat an id are texts of their own; other
    columns are ignored.
    """
    order = settings.order
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    main = -(-size // settings.block_bytes) + 1
    aside = -(-main // settings.aside)
    # Copies of a text are set aside together, or they would vouch for each other.
    row = F.xxhash64(id_col, text_col)
    blocks = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                          F.coalesce(F.expr(learn), F.lit(False)).alias("learn"), row.alias("row"))
              .withColumn("block", F.when(F.col("learn") & (F.pmod(F.xxhash64("text"), F.lit(settings.aside)) == 0),
                                          main + F.pmod("row", F.lit(aside))).otherwise(F.pmod("row", F.lit(main))).cast("int"))
              .select("block", "id", "text", "learn"))
    answers = _answers(_requests(blocks, main, order), main)
    statistics = _aside_statistics(blocks.where(F.col("block") >= main), answers.where(F.col("block") >= main), order)
    model = _fitted(statistics, answers, settings)
    # Every block gets the model on a row of its own beside its answers.
    shared = model.select(F.explode(F.sequence(F.lit(0), F.lit(main + aside - 1))).alias("block"), F.lit(-1).alias("bucket"),
                          F.lit(0).cast("long").alias("size"), F.lit(None).cast("binary").alias("every"), "tokens", "distinct", "weights")
    told = answers.select("block", "bucket", "size", "every", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("tokens", "long"), ("distinct", "long"), ("weights", "array<double>"))]).union(shared)
    names = [id_col, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table([pa.array([], t) for t in (texts["id"].type, pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2)], names)
        head, = found.filter(pa.compute.equal(found["bucket"], -1)).to_pylist()
        counts = _counts(found.filter(pa.compute.not_equal(found["bucket"], -1)), "every")
        tokens, distinct, block = head["tokens"], head["distinct"], _Block(texts["text"].to_pylist(), order)
        shares, contexts = block.estimates(counts)
        weights = np.array(head["weights"]).reshape(-1, _CONTEXTS)
        chance = _mixture(weights[:, contexts], _components(shares, tokens, distinct))[1]
        sums = lambda values: np.add.reduceat(values, block.firsts)
        return pa.table([texts["id"], texts["learn"], pa.array(block.sizes), pa.array(sums((shares[0] > 0).astype(np.int64))),
                         pa.array(np.full(len(texts), tokens)), pa.array(sums(np.log10((shares[0] + 1) / (tokens + distinct + 1)))),
                         pa.array(sums(np.log10(chance)))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (blocks.groupBy("block").cogroup(told.groupBy("block"))
            .applyInArrow(score, f"`{id_col}` {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
