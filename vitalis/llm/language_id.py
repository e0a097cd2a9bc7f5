"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter after the three before it.
All models share sorted arrays of character runs: a run is found by one binary search and
its row holds the log-probabilities under every language.  A text gets the language of the
lowest cross-entropy per character, and is rejected where that comes near what texts of
other languages show under the model, measured on held-back texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalis.llm.worker_memory import releasing

ORDER = 4
SAMPLE_DOCS = 2000  # documents per language that a model is fitted on, at most
_PARTS = 64  # of a language, each of which is ranked by itself first
_HELD_BACK = 4  # one in so many of them calibrates the rejection instead
_ROOM = 0.75  # accepted share of the way from a language's own texts to the nearest other language's
_FULL_LENGTH = 400  # characters from which on a text's cross-entropy counts as settled; shorter ones get more room
_SLICE_CHARS = 1 << 17
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point: its lower-case letter, or a space for everything else."""
    table = np.full(0x110000, _SPACE, np.uint16)
    for point in range(0x10000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    for plane in range(0x10000, 0x110000):
        if chr(plane).isalpha():
            table[plane] = plane & 0xFFFF | 0xE000  # rare letters share codes of the private area
    return table


def character_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter or space of the texts with the three before it, packed in 16 bits each, and each text's offsets.

    Anything between letters is one space; a text starts with one.
    """
    points = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[points].astype(np.uint64)
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])  # of the space before each text
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    keep[starts[:-1]] = True
    keep[-1] = False
    offsets = np.concatenate([[0], np.cumsum(keep)])[starts]
    codes = codes[keep]
    runs = codes.copy()
    for back in range(1, ORDER):
        before = np.full(len(codes), _SPACE, np.uint64)
        before[back:] = codes[:-back]
        for k in range(back):  # what lies before a text is blank
            at = offsets[:-1] + k
            before[at[at < len(codes)]] = _SPACE
        runs |= before << np.uint64(16 * back)
    return runs, offsets


@dataclass
class LanguageModel:
    """``runs[k]`` and ``logs[k]``: sorted runs of k+1 characters and their log-probabilities, a column per language.
    ``contexts[k]`` and ``weights[k]``: sorted runs of k characters and the log-weight left for shorter runs."""

    languages: list[str]
    runs: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    floor: float
    own: np.ndarray | None = None  # usual cross-entropy of each language's own texts
    room: np.ndarray | None = None  # how far above it a text may be

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        out = np.zeros((len(runs), len(self.languages)), np.float32)
        open_, part = np.arange(len(runs)), runs
        for k in range(ORDER - 1, -1, -1):
            at = np.minimum(np.searchsorted(self.runs[k], part), len(self.runs[k]) - 1)
            found = self.runs[k][at] == part
            out[open_[found]] += self.logs[k][at[found]]
            open_, part = open_[~found], part[~found]
            if not len(open_):
                return out
            if k:
                context = part >> np.uint64(16)
                at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
                known = self.contexts[k][at] == context
                out[open_[known]] += self.weights[k][at[known]]
                part = part & np.uint64((1 << 16 * k) - 1)
        out[open_] += self.floor
        return out

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Nats per character of each text under each language (infinite where a text has no letter), then its length."""
        runs, offsets = character_runs(texts)
        logs = np.add.reduceat(self.log_probabilities(runs), offsets[:-1], axis=0)
        bare = np.add.reduceat((runs & np.uint64(0xFFFF)) != _SPACE, offsets[:-1]) == 0
        length = np.diff(offsets)[:, None]
        return np.hstack([np.where(bare[:, None], np.inf, -logs / length), length])


def _discount(counts: np.ndarray) -> float:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    return float(min(0.95, max(0.1, once / max(1, once + 2 * twice))))


def fit(counts: list[tuple[np.ndarray, np.ndarray]], languages: list[str]) -> LanguageModel:
    """Models from each language's runs of ORDER characters (sorted) and their counts."""
    levels = []  # per language, per length: runs, numbers; shorter runs count the different characters before them
    for runs, numbers in counts:
        own = [(runs, numbers.astype(np.float64))]
        for k in range(ORDER - 1, 0, -1):
            short, kinds = np.unique(own[0][0] & np.uint64((1 << 16 * k) - 1), return_counts=True)
            own.insert(0, (short, kinds.astype(np.float64)))
        levels.append(own)
    alphabet = len(np.unique(np.concatenate([own[0][0] for own in levels]))) + 1
    floor = -np.log(alphabet)
    model = LanguageModel(languages, [], [], [], [], floor)
    for k in range(ORDER):
        runs = np.unique(np.concatenate([own[k][0] for own in levels]))
        contexts = np.unique(runs >> np.uint64(16)) if k else np.zeros(1, np.uint64)
        logs = np.empty((len(runs), len(languages)), np.float32)
        weights = np.zeros((len(contexts), len(languages)), np.float32)
        context_of = np.searchsorted(contexts, runs >> np.uint64(16)) if k else np.zeros(len(runs), np.int64)
        if k:
            shorter = np.searchsorted(model.runs[k - 1], runs & np.uint64((1 << 16 * k) - 1))
        for column, own in enumerate(levels):
            own_runs, numbers = own[k]
            cut = _discount(numbers)
            at = np.searchsorted(runs, own_runs)
            total = np.bincount(context_of[at], numbers, len(contexts))
            kinds = np.bincount(context_of[at], minlength=len(contexts))
            left = np.where(total > 0, cut * kinds / np.maximum(total, 1), 1.0)
            direct = np.zeros(len(runs))
            direct[at] = (numbers - cut) / total[context_of[at]]
            lower = np.exp(model.logs[k - 1][shorter, column]) if k else 1 / alphabet
            logs[:, column] = np.log(direct + left[context_of] * lower)
            weights[:, column] = np.log(left)
        if not k:
            model.floor = float(floor + weights[0].mean())
        model.runs.append(runs)
        model.logs.append(logs)
        model.contexts.append(contexts)
        model.weights.append(weights)
    return model


@releasing
def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            runs, numbers = np.unique(character_runs(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(numbers, pa.int64())],
                names=["lang", "run", "number"])


def smallest_places(rows: DataFrame, number: int) -> DataFrame:
    """The ``number`` smallest places of each language (lang, place).

    Each part of a language gives no more than that to the last ranking, whatever the size of the table.
    """
    part = F.pmod("place", F.lit(_PARTS))
    for keys in (["lang", part], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
        rows = rows.select("lang", "place", rank.alias("n")).filter(F.col("n") <= number)
    return rows.select("lang", "place")


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Fit on up to ``sample_docs`` documents per language (those with the smallest hashes of id and text).

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows without text or language are
    left out.  Returns None where nothing is left.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL AND text RLIKE '\\\\p{L}'").select(
        F.col("lang").cast("string"), "text", F.xxhash64("doc_id", "text").alias("place"))
    chosen = smallest_places(rows, sample_docs).distinct()
    sample = rows.join(F.broadcast(chosen), ["lang", "place"]).withColumn("held", F.pmod("place", F.lit(_HELD_BACK)) == 0)
    sample = sample.select("lang", "text", "held").persist()
    try:
        table = (sample.filter("NOT held").select("lang", "text").mapInArrow(_count_runs, "lang string, run long, number long")
                 .groupBy("lang", "run").agg(F.sum("number").alias("number")).toArrow())
        languages = sorted(table.column("lang").unique().to_pylist())
        if not languages:
            return None
        counts = []
        for language in languages:
            own = table.filter(pc.equal(table.column("lang"), language))
            runs = own.column("run").to_numpy().view(np.uint64)
            order = np.argsort(runs)
            counts.append((runs[order], own.column("number").to_numpy()[order]))
        model = fit(counts, languages)
        # Usual cross-entropy of each language's held-back texts under each model.
        usual = {(row.lang, row.pos): row.middle for row in (
            sample.filter("held").select("lang", _scores(model)("text").alias("s"))
            .select("lang", F.posexplode("s.entropies")).groupBy("lang", "pos").agg(F.median("col").alias("middle")).collect())}
        own = np.array([usual.get((name, k), 0.0) for k, name in enumerate(languages)])
        others = [[usual[name, k] for name in languages if (name, k) in usual and name != languages[k]]
                  for k in range(len(languages))]
        model.own = own
        model.room = np.array([_ROOM * (min(far) - near) if far else np.inf for near, far in zip(own, others)])
        return model
    finally:
        sample.unpersist()


def _scores(model: LanguageModel):
    """Arrow function for ``identify``."""
    sent = [model]

    @F.arrow_udf("struct<lang: string, entropy: double, length: long, score: double, accepted: boolean, entropies: array<double>>")
    @releasing
    def scored(texts: pa.Array) -> pa.Array:
        own, held, size, found = sent[0], [], 0, []
        for text in texts:
            held.append(text.as_py() or "")
            size += len(held[-1])
            if size > _SLICE_CHARS:
                found.append(own.cross_entropies(held))
                held, size = [], 0
        if held:
            found.append(own.cross_entropies(held))
        table = np.concatenate([np.zeros((0, len(own.languages) + 1)), *found])
        entropies, length = table[:, :-1], table[:, -1]
        best = entropies.argmin(axis=1) if len(entropies) else np.zeros(0, np.int64)
        lowest = entropies[np.arange(len(best)), best]
        real = np.isfinite(lowest)
        with np.errstate(invalid="ignore"):
            # Ten characters' worth of evidence at the text's rate, so that the score doesn't follow the length.
            score = np.where(real, 1 / np.exp(10 * (lowest[:, None] - entropies)).sum(axis=1), 0.0)
            settled = np.sqrt(np.minimum(length, _FULL_LENGTH) / _FULL_LENGTH)
            accepted = real if own.room is None else real & ((lowest - own.own[best]) * settled <= own.room[best])
        names = np.array([*own.languages, "und"], object)[np.where(real, best, len(own.languages))]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(real, lowest, np.nan), mask=~real),
             pa.array(length, pa.float64()).cast(pa.int64()), pa.array(score), pa.array(accepted),
             pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1) * len(own.languages), pa.int32()),
                                      pa.array(np.where(real[:, None], entropies, np.nan).reshape(-1)))],
            names=["lang", "entropy", "length", "score", "accepted", "entropies"])

    return scored.asNondeterministic()  # so that Spark doesn't score anew for each use of the result


def identify(text: str | Column, model: LanguageModel | None) -> Column:
    """Struct ``lang``, ``entropy`` (nats per character), ``length`` (letters and the spaces between words),
    ``score`` (0 to 1), ``accepted`` and ``entropies`` (under every model) of a whole text.

    A text that is null or has no letter is ``und``, with score 0 and not accepted; so is
    every text where there is no model.  Equal entropies go to the first language by name.
    """
    text = F.col(text) if isinstance(text, str) else text
    if model is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(None).cast("double").alias("entropy"),
                        F.lit(0).cast("long").alias("length"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"),
                        F.array().cast("array<double>").alias("entropies"))
    return _scores(model)(text)
