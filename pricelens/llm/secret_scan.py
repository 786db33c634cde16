"""Secrets in texts: known forms, and other strings that look random.

Three patterns find assigned secrets, access keys and long hexadecimal
strings.  Character Markov models find more.  There is one for the random
strings of each usual alphabet, which starts from equal chances and learns from
the values that the patterns found, and one for the other long tokens of the
same texts, which are nearly all ordinary words and identifiers.  A token whose
characters follow each other as those of a random string of any alphabet do, by
the ratio of the two likelihoods, is reported too.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.spans import Pattern, all_matches, apart_from, count_of, listed, matches
from pricelens.sources.tables import read

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
PATTERNS = [
    Pattern("assign", ASSIGNED, None, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 1)) >= 12),
    Pattern("access", r"AKIA[A-Z0-9]++", "AKIA", lambda m: F.length(m) >= 18),
    Pattern("hex", r"[0-9a-f]{16,}+", None, lambda m: F.length(m) >= 16),
]
# Tokens that the models judge: long enough for a likelihood to say something.
TOKEN = Pattern("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+", None, lambda m: F.length(m) >= 16)
FIRST, LAST = ord("+"), ord("z")
WIDTH = LAST - FIRST + 1
CHARS = [chr(c) for c in range(FIRST, LAST + 1)]
# Mean log-likelihood ratio per pair of neighbouring characters from which a token counts as random:
# for the shortest token, over 1,800 times likelier as a random string than as an ordinary one.
RANDOM_FROM = 0.5
# A labelled value belongs to the first alphabet that has all its characters, or else to the last.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/-_",
}
# Share of a random string's characters that may be from outside its alphabet, such as separators.
OUTSIDE = 0.01
# How often at the least an ordinary word stands in capitals, and a character is followed by each separator
# or by its successor, as in placeholders like abcdef.
CAPITALS = 0.1
JOINED, SEPARATORS = 0.02, "+/-_"


def _alphabet(token: Column) -> Column:
    *narrow, widest = ALPHABETS
    return F.coalesce(*[F.when(F.translate(token, ALPHABETS[a], "") == "", a) for a in narrow], F.lit(widest))


def _pair_counts(docs: DataFrame) -> DataFrame:
    """How often one character follows another in labelled values by alphabet, and in ordinary tokens (null), over all texts."""
    text = F.coalesce("text", F.lit(""))
    tokens = docs.select(
        F.regexp_extract_all(text, F.lit(TOKEN.regex), F.lit(0)).alias("tokens"),
        F.filter(F.regexp_extract_all(text, F.lit(ASSIGNED), F.lit(1)), lambda v: F.length(v) >= 12).alias("assigned"),
    ).where("size(tokens) > 0 or size(assigned) > 0")
    known = F.filter("tokens", lambda t: F.regexp_like(t, F.lit(r"^([0-9a-f]{16,}|AKIA[A-Z0-9]{14,})$")))
    tokens = tokens.select("tokens", F.concat("assigned", known).alias("secrets"))
    samples = tokens.select(
        F.explode(F.concat(
            F.transform("secrets", lambda t: F.struct(_alphabet(t).alias("alphabet"), t.alias("token"))),
            F.transform(
                F.array_except("tokens", "secrets"), lambda t: F.struct(F.lit(None).cast("string").alias("alphabet"), t.alias("token"))
            ),
        )).alias("s")
    )
    pairs = F.transform(F.sequence(F.lit(1), F.length("s.token") - 1), lambda i: F.substring(F.col("s.token"), i, F.lit(2)))
    return samples.select("s.alphabet", F.explode(pairs).alias("pair")).groupBy("alphabet", "pair").count()


def _random_model(pairs: Counter, alphabet: str) -> dict[str, float]:
    """Chance of the second character of every pair after the first; what was counted weighs half at most."""
    firsts: Counter = Counter()
    for pair, n in pairs.items():
        firsts[pair[0]] += n
    model = {}
    for a in CHARS:
        equal = max(firsts[a], len(alphabet))
        for b in CHARS:
            chance = (1 - OUTSIDE) / len(alphabet) if b in alphabet else OUTSIDE / (WIDTH - len(alphabet))
            model[a + b] = (pairs[a + b] + equal * chance) / (firsts[a] + equal)
    return model


def _ordinary_model(pairs: Counter) -> dict[str, float]:
    """The same for ordinary tokens; rare first characters take after the frequency of the second one.

    Each pair counts once less, as it may have been seen in the judged token only.  All other smoothing
    is by shares of the counts, so a larger corpus of the same kind gives the same model.
    """
    pairs = Counter({pair: n - 1 for pair, n in pairs.items() if n > 1})
    counts: dict[str, float] = defaultdict(float, pairs)
    for pair, n in pairs.items():
        if pair.islower() and pair.isalpha():
            counts[pair.upper()] += CAPITALS * n
        counts[pair[0] + chr(ord(pair[0]) + 1)] += JOINED * n
        for sign in SEPARATORS:
            counts[pair[0] + sign] += JOINED * n
            counts[sign + pair[1]] += JOINED * n
            counts[sign + sign] += JOINED * JOINED * n
    firsts, seconds = defaultdict(float), defaultdict(float)
    for pair, n in counts.items():
        firsts[pair[0]] += n
        seconds[pair[1]] += n
    mean = sum(firsts.values()) / WIDTH or 1.0
    single = {b: (seconds[b] + mean / 10) / (mean * WIDTH + mean / 10 * WIDTH) if counts else 1 / WIDTH for b in CHARS}
    return {a + b: (counts[a + b] + mean * single[b]) / (firsts[a] + mean) for a in CHARS for b in CHARS}


def likelihood_ratios(docs: DataFrame) -> list[list[float]]:
    """For each alphabet, the log-likelihood ratio of every pair of characters, random over ordinary.

    One row of ``WIDTH`` per first character.  The counts come to at most
    five rows per pair of characters, whatever the size of the corpus.
    """
    pairs: dict[str | None, Counter] = defaultdict(Counter)
    for alphabet, pair, n in _pair_counts(docs).collect():
        pairs[alphabet][pair] += n
    ordinary = _ordinary_model(pairs[None])
    models = [_random_model(pairs[name], alphabet) for name, alphabet in ALPHABETS.items()]
    return [[math.log(model[p] / ordinary[p]) for p in ordinary] for model in models]


def randomness(token: Column, ratios: list[list[float]]) -> Column:
    """Mean log-likelihood ratio over the token's neighbouring characters, for the alphabet that gives the highest."""
    def code(i: Column) -> Column:
        return F.ascii(F.substring(token, i, F.lit(1))) - FIRST

    def total(of_alphabet: list[float]) -> Column:
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in of_alphabet)), ",").cast("array<double>")
        return F.aggregate(
            F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
            lambda acc, i: acc + F.coalesce(F.get(table, code(i) * WIDTH + code(i + 1)), F.lit(0.0)),
        )

    return F.greatest(*[total(r) for r in ratios]) / (F.length(token) - 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: ``doc_id``, ``base`` (pattern matches) and ``random`` (what the models add).

    Both are arrays of ``(start, rank, end, kind, found)``.  A null text
    counts as empty; null ids and repeated rows pass through; other columns
    than ``doc_id`` and ``text`` are not read.
    """
    ratios = likelihood_ratios(docs)
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", all_matches(text, PATTERNS).alias("base"), matches(text, TOKEN, len(PATTERNS)).alias("tokens"))
    random = F.filter(apart_from(F.col("tokens"), F.col("base")), lambda s: randomness(s["found"], ratios) >= RANDOM_FROM)
    return found.select("doc_id", "base", random.alias("random"))


def document_secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by pattern, a digest of their spans and all spans as text."""
    found = find_secrets(read(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *[count_of(F.col("base"), p.kind).alias(f"n_{p.kind}") for p in PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "random"))).alias("spans"),
    )
