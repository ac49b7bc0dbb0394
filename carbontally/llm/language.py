"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a sample of
labelled text. A document is cut greedily into the longest phrases that the
sample contains: text in the sample's language needs few, long phrases. The
language that needs the fewest, normalised by what its sample's size lets one
expect, wins. Texts are parsed as UTF-8 bytes, which keeps every letter of every
script apart with few symbols.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.tables import read

#: Characters of labelled text that the model is fitted on: for each language,
#: and for all together when there are many.
LANGUAGE_CHARS, MODEL_CHARS = 40_000, 800_000
#: Characters taken from one labelled document.
SAMPLE_CHARS = 400
#: Texts are parsed in stretches of so many bytes, side by side.
STRETCH = 512
PIECE_CHARS = 1 << 20
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions, symbol -> state, from each state of the automaton of all substrings."""
    after, link, longest, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(after)
        after.append({}), link.append(0), longest.append(longest[last] + 1)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if longest[p] + 1 == longest[q]:
                link[new] = q
            else:
                twin = len(after)
                after.append(dict(after[q])), link.append(link[q]), longest.append(longest[p] + 1)
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return after


def labelled_sample(labelled: DataFrame) -> dict[str, str]:
    """Text of each language, from documents picked by a hash of their text. Copies
    are picked together and count once, in the rate as in the sample."""
    languages = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()}
    if not languages:
        return {}
    chars = min(LANGUAGE_CHARS, MODEL_CHARS // len(languages))
    wanted = 2 * -(-chars // SAMPLE_CHARS)
    shares = F.create_map(*[x for k, n in languages.items() for x in (F.lit(k), F.lit(wanted / n))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(2.0**53)
    sample = (labelled.where(draw < shares[F.col("lang")])
              .select("lang", F.xxhash64("text").alias("key"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .groupBy("lang").agg(F.array_sort(F.collect_set(F.struct("key", "text"))).alias("texts")))
    return {r["lang"]: " ".join(t["text"] for t in r["texts"]).lower()[:chars] for r in sample.collect()}


class Model:
    """The automata of all languages, their states numbered on.

    Most states go on with one byte only: ``only`` is its code, ``then`` the next
    state. The others, such as the roots, have 0 there, and ``then`` is the place of their row in
    ``rows``, as wide as their language has different bytes and one for all
    others. Each Python worker holds a model, so its size counts.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.letters = np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)])
        self.codes = np.zeros((len(samples), 256), np.uint8)
        roots, only, then, rows = [], [], [], [np.full(1, -1, np.int32)]
        places = 1
        for codes, language in zip(self.codes, self.languages):
            data = self.data(samples[language])
            known = np.unique(data)
            codes[known] = np.arange(1, len(known) + 1)
            root = len(only)
            roots.append(root)
            for state, steps in enumerate(suffix_automaton(codes[data].tolist())):
                if state and len(steps) == 1:
                    [(code, to)] = steps.items()
                    only.append(code), then.append(root + to)
                else:
                    row = np.full(len(known) + 1, -1, np.int32)
                    row[list(steps)] = [root + to for to in steps.values()]
                    only.append(0), then.append(places)
                    rows.append(row)
                    places += len(row)
        self.roots, self.rows = np.array(roots, np.int32), np.concatenate(rows)
        self.only, self.then = np.array(only, np.uint8), np.array(then, np.int32)
        self.scale = np.array([np.log2(len(samples[x]) + 2) for x in self.languages])

    def data(self, text: str) -> np.ndarray:
        """The bytes of a text, with a space for each character that is no letter or mark."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        points = np.where(self.letters[points], points, np.uint32(32))
        return np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)

    def step(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The states that ``code`` leads to, -1 for none."""
        only, then = self.only.take(state), self.then.take(state)
        many = only == 0
        return np.where(many, self.rows.take((then + code) * many), np.where(only == code, then, -1))

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases per byte, by text and language."""
        parts = [self.data(t) for t in texts]
        lengths, data = np.array([len(x) for x in parts]), np.concatenate(parts)
        n = -(-lengths // STRETCH)
        row = np.repeat(np.arange(len(texts)), n)
        at = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
        size = np.minimum(STRETCH, lengths[row] - at)
        start = at + (np.cumsum(lengths) - lengths)[row]
        order = np.argsort(-size, kind="stable")
        row, size, start = row[order], size[order], start[order]
        roots = self.roots[:, None]
        first = self.then[roots]
        state = np.repeat(roots, len(row), 1)
        count = np.zeros(state.shape)
        for step in range(int(size.max(initial=0))):
            m = np.searchsorted(-size, -step)
            c = self.codes[:, data[start[:m] + step]]
            to = self.step(state[:, :m], c)
            ended = to < 0
            count[:, :m] += ended
            again = self.rows.take(first + c)
            state[:, :m] = np.where(ended, np.where(again < 0, roots, again), to)
        total = np.stack([np.bincount(row, x, len(texts)) for x in count], 1) + 1
        return total * self.scale / np.maximum(lengths, 1)[:, None]


def has_letter(text: str | None) -> bool:
    return bool(text) and (text.lower() != text.upper() or any(map(str.isalpha, text)))


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``.

    The model is fitted on a sample of ``labelled`` (``text``, ``lang``; null
    languages are left out), bounded by the constants above. Whole texts are
    parsed. ``score`` is how far the winner leads the runner-up, from 0 to 1.
    Null texts and texts without a letter, and all texts if nothing is
    labelled, get ``und`` and 0. One row for each row of ``docs``; columns of
    these two names are replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Model(labelled_sample(labelled.where("lang is not null and text is not null"))))

    def predict(texts: pa.Array) -> pa.Array:
        known = model.value
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))

        def judge(piece: dict[int, str]) -> None:
            cost = known.phrases(list(piece.values()))
            low = np.sort(np.concatenate([cost, np.full((len(piece), 1), np.inf)], 1), 1)
            languages[list(piece)] = np.array(known.languages, object)[cost.argmin(1)]
            scores[list(piece)] = 1 - low[:, 0] / low[:, 1]

        piece, size = {}, 0
        for i, text in enumerate(texts if known.languages else []):
            text = text.as_py()
            if has_letter(text):
                piece[i], size = text.lower(), size + len(text)
            if size >= PIECE_CHARS:
                judge(piece)
                piece, size = {}, 0
        if piece:
            judge(piece)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    judged = F.arrow_udf(predict, "lang_pred string, score double")
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, judged("text").alias("judged_")).select(*kept, "judged_.*")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents, by a
    checksum of the id, is held out from the labelled text."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out)).drop("text")
