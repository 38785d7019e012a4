"""Secrets in texts: fixed patterns, and random strings told from identifiers by Markov models."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import stored

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that may be secrets without any mark.
UNMARKED = r"[A-Za-z0-9+/_=-]{16,}"
#: Words, however unusual: of random strings with digits among their characters, one in 200 has no digit at 16 characters.
WORD = r"^[A-Za-z]?[a-z]+$"
#: The characters of the models; all others count as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_UPPER, _LOWER, _DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
#: The characters that random strings are drawn from; each set has a model of its own.
RANDOM = ["0123456789abcdef", "0123456789ABCDEF", _UPPER + "234567", _LOWER + _DIGITS, _UPPER + _DIGITS, _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_"]
#: Words of sample identifiers. Every other one is held out to set the thresholds.
WORDS = """account address aggregate align anchor application archive array attribute average background balance batch binary block boundary branch
browser buffer builder button cache callback category channel character child client cluster collection column command comment common component
compress condition config connection container content context control convert counter create current customer database default delete delivery
dependency description destination detail device dictionary directory display document domain download driver dynamic editor element enable encoding
engine entity environment error event example exception execute export expression factory feature field filter folder format frame function gateway
generate global graph group handler header height history identifier image implementation import index information initialize input instance integer
interface internal invoice iterator journal keyboard language layout length level library license limit listener local location manager mapping
market matrix measure member memory message method minimum model module monitor network normalize notification number object observer offset operation
option order output package page parameter parent parser partition password pattern payment performance permission pipeline platform pointer policy
position prefix previous primary process product profile program project property protocol provider public quality query queue random range record
reference register release remote render report request reset resource response result revision route runtime sample schedule schema screen search
section security selector sequence server service session setting shape signature simple single snapshot source standard status storage stream string
structure style subject summary support switch symbol system table target template temporary test thread threshold timestamp token tool transaction
transform translation trigger type unique update upload user utility validate value variable vector version view visible volume warning weather widget
width window wizard worker workflow wrapper write year zone""".split()
#: Lengths for which a threshold is measured; longer strings need the last one.
SHORTEST, LONGEST = 16, 64
#: Share of held-out identifiers of a length that may pass its threshold.
FALSE = 0.0005
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost matches that don't overlap, in characters; too short values are dropped afterwards.

    The text between matches and the matches themselves add up to the positions."""
    regex = F.lit(pattern)
    between, found, values = F.split(text, pattern, -1), F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group))
    parts = F.arrays_zip(between.alias("between"), found.alias("found"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, x: Column) -> Column:
        first = done["at"] + F.length(x["between"])
        end = first + F.length(x["found"])
        span = F.struct(first.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(F.coalesce(end, done["at"]).alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda x: x["spans"])).otherwise(F.array().cast(SPAN))


def _steps(value: Column) -> Column:
    """The number of every pair of neighbouring characters of a string of two or more."""
    code = lambda at: F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * (len(ALPHABET) + 1) + code(i + 1))


def _identifiers(rng: random.Random, words: list[str], n: int) -> list[str]:
    """Made-up names, paths, dates and numbers of LONGEST characters at least."""
    joins = [("_", str.lower), ("_", str.upper), ("-", str.lower), ("/", str.lower), ("", str.capitalize), (".", str.lower), ("=", str.lower), ("", str.lower)]

    def part() -> str:
        kind = rng.random()
        return rng.choice(words) if kind < 0.9 else str(rng.randrange(10 ** rng.choice([1, 2, 4]))) if kind < 0.98 else f"20{rng.randrange(40):02}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"

    numbers = ["".join(rng.choices(_DIGITS, k=LONGEST)) for _ in range(n // 50)] + [x * LONGEST for x in ALPHABET] * 20
    return numbers + [join.join(case(part()) for _ in range(LONGEST)) for join, case in rng.choices(joins, k=n)]


def _pairs(values: list[str]) -> np.ndarray:
    """The number of every pair of neighbours in the first LONGEST characters."""
    code = np.array([[ALPHABET.index(c) + 1 for c in x[:LONGEST]] for x in values])
    return code[:, :-1] * (len(ALPHABET) + 1) + code[:, 1:]


@cache
def fit() -> tuple[list[list[float]], list[float]]:
    """For every set of RANDOM the log-likelihood ratio of each pair of characters, and the least sum for each length.

    All classes are first-order Markov models with add-half smoothing, fitted to labelled samples: random strings are
    drawn, identifiers are made up from WORDS. Nothing is learned from the texts, which may be full of secrets. The thresholds let the share FALSE of held-out identifiers pass."""
    rng, n = random.Random(1), len(ALPHABET) + 1

    def logs(counts: np.ndarray) -> np.ndarray:
        counts = counts.reshape(n, n) + 0.5
        return np.log(counts / counts.sum(axis=1, keepdims=True)).ravel()

    counts = np.bincount(_pairs(_identifiers(rng, WORDS[::2], 8000)).ravel(), minlength=n * n).astype(float)
    tables = np.stack([logs(np.bincount(_pairs(["".join(rng.choices(x, k=LONGEST)) for _ in range(3000)]).ravel(), minlength=n * n)) for x in RANDOM]) - logs(counts)
    held_out = [x[i : i + LONGEST] for x in _identifiers(rng, WORDS[1::2], 8000) for i in [rng.randrange(max(len(x) - LONGEST, 0) + 1)]]
    sums = tables[:, _pairs(held_out)].cumsum(axis=2).max(axis=0)
    return tables.tolist(), [max(0.0, float(np.quantile(sums[:, length - 2], 1 - FALSE))) for length in range(SHORTEST, LONGEST + 1)]


def is_random(value: Column, model: tuple[list[list[float]], list[float]]) -> Column:
    """Whether the summed log-likelihood ratio of a string, by the best of the random models, passes the threshold of its length."""
    numbers = lambda x: F.split(F.lit(",".join(f"{y:.4f}" for y in x)), ",").cast("array<double>")
    steps = _steps(value)
    ratio = lambda table: F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.get(table, step))
    return F.greatest(*(ratio(numbers(x)) for x in model[0])) > F.get(numbers(model[1]), F.least(F.length(value), F.lit(LONGEST)) - SHORTEST)


def find(docs: DataFrame) -> DataFrame:
    """doc_id with ``marked`` and ``unmarked`` secrets of every row of ``docs`` (doc_id, text).

    Both are lists of start, kind, end and value, in order of start and then kind; positions
    are characters of the text, the end excluded. Marked ones follow PATTERNS (kinds 0 to 2).
    Unmarked ones (kind 3) are other strings that a Markov model of random strings explains
    better than one of identifiers. NULL and
    empty texts hold none; repeated rows stay."""
    text = F.coalesce("text", F.lit(""))
    marked = F.array_sort(F.concat(*(_matches(text, i, *rest) for i, (_, *rest) in enumerate(PATTERNS))))
    others = _matches(text, len(PATTERNS), UNMARKED, 0, 0)
    apart = lambda x: ~F.exists("marked", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))
    found = stored(docs.select("doc_id", marked.alias("marked"), others.alias("others")).withColumn("others", F.filter("others", apart)), "secret-candidates")
    return found.select("doc_id", "marked", F.filter("others", lambda x: ~x["value"].rlike(WORD) & is_random(x["value"], fit())).alias("unmarked"))
