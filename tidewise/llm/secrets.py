"""Find secrets in texts: known forms, and strings that look drawn at random.

All of it is column expressions. A string of letters and digits is read as hexadecimal, base 32 or
base 64, one of letters alone as drawn from both cases, and tested for what random characters of that encoding show: an even use of the alphabet
(chi-squared), as many runs above and below its middle as by chance, and no correlation between
neighbours. Strings that fail the tests together, at a false-discovery rate that is controlled within
each range of lengths, are ordinary text; the others are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.sinks import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Known forms, in the order in which spans at one place are listed.
FORMS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{14,}", "hex": r"[0-9a-f]{16,}"}
RANDOM = r"[A-Za-z0-9+/_-]{20,}"
KINDS = [*FORMS, "random"]
_ALPHABETS = {16: "0123456789abcdef", 32: "abcdefghijklmnopqrstuvwxyz234567",
              52: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
              64: "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"}
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def _places(text: str, kind: str, pattern: str) -> tuple[Column, Column]:
    """All matches of a pattern, and the texts between them."""
    matches = F.coalesce(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.array().cast("array<string>"))
    return matches.alias(f"{kind}_found"), F.when(F.col(text).rlike(pattern), F.split(text, pattern, -1)).alias(f"{kind}_gaps")


def _spans(kind: str) -> Column:
    """Start, rank of the kind, end and value of each match, counted in characters."""
    return F.expr(f"""aggregate(sequence(0, size({kind}_found) - 1),
        named_struct('at', 0, 'spans', cast(array() as {_SPAN})),
        (s, i) -> named_struct(
            'at', s.at + length({kind}_gaps[i]) + length({kind}_found[i]),
            'spans', array_append(s.spans, named_struct(
                'start', s.at + length({kind}_gaps[i]), 'rank', {KINDS.index(kind)},
                'end', s.at + length({kind}_gaps[i]) + length({kind}_found[i]), 'value', {kind}_found[i]))),
        s -> s.spans)""")


def _upper_tail(z: str) -> str:
    """P(Z > z) of a standard normal Z, for z >= 0 (Abramowitz and Stegun 7.1.26), never quite 0."""
    t = f"(1 / (1 + 0.3275911 * ({z}) / sqrt(2D)))"
    series = f"{t} * (0.254829592 + {t} * (-0.284496736 + {t} * (1.421413741 + {t} * (-1.453152027 + {t} * 1.061405429))))"
    return f"greatest(1e-300, 0.5 * {series} * exp(-pow({z}, 2) / 2))"


def randomness(value: str) -> str:
    """SQL for the probability that random characters of its encoding look as uneven as ``value``."""
    text = f"""case when {value} rlike '^[A-Za-z]+$' then named_struct('base', 52, 'own', {value})
        when {value} rlike '^([0-9a-f]+|[0-9A-F]+)$' then named_struct('base', 16, 'own', lower({value}))
        when {value} rlike '^([a-z2-7]+|[A-Z2-7]+)$' then named_struct('base', 32, 'own', lower({value}))
        else named_struct('base', 64, 'own', translate({value}, '-_', '+/')) end"""
    alphabet = "case x.base " + " ".join(f"when {k} then '{v}'" for k, v in _ALPHABETS.items()) + " end"
    digits = f"""transform(array({text}), x -> named_struct('k', double(x.base), 'n', double(length(x.own)),
        'digits', transform(split(x.own, ''), c -> double(instr({alphabet}, c) - 1))))"""
    sums = f"""transform({digits}, x -> named_struct('k', x.k, 'n', x.n,
        'squares', aggregate(array_distinct(x.digits), 0D,
            (s, d) -> s + pow(size(filter(x.digits, e -> e = d)), 2)),
        'runs', aggregate(sequence(1, size(x.digits) - 1), 1D,
            (s, i) -> s + if((x.digits[i] < x.k / 2) = (x.digits[i - 1] < x.k / 2), 0, 1)),
        'products', aggregate(sequence(1, size(x.digits) - 1), 0D,
            (s, i) -> s + (x.digits[i] - (x.k - 1) / 2) * (x.digits[i - 1] - (x.k - 1) / 2))))"""
    scores = f"""transform({sums}, x -> array(
        greatest(0D, (x.k / x.n * x.squares - x.n - (x.k - 1)) / sqrt(2 * (x.k - 1) * (x.n - 1) / x.n)),
        abs(x.runs - (x.n + 1) / 2) / sqrt((x.n - 1) / 4),
        abs(x.products) / ((x.k * x.k - 1) / 12 * sqrt(x.n - 1))))"""
    # Fisher's combination of the three: minus twice the sum of the logarithms is chi-squared with 6 degrees
    half = f"""transform({scores}, z -> -ln({_upper_tail('z[0]')})
        - ln(least(1D, 2 * {_upper_tail('z[1]')})) - ln(least(1D, 2 * {_upper_tail('z[2]')})))"""
    return f"element_at(transform({half}, h -> greatest(1e-300, exp(-h) * (1 + h + h * h / 2))), 1)"


def find_secrets(docs: DataFrame, discovery_rate: float = 0.01) -> DataFrame:
    """Spans of secrets in ``text`` by ``doc_id``: columns doc_id and spans.

    ``spans`` is an array of (start, rank, end), in characters, the end exclusive and rank the place of
    the kind in ``KINDS``, in that order. Matches of one kind don't overlap. A random string is only
    reported outside the known forms, and if it has a letter; one of letters alone, only if it mixes both cases as
    chance would, since long words are in one case. ``discovery_rate`` bounds, per doubling of length, the share of
    truly random strings among those taken for ordinary text. One row per input row; a null or empty
    text has no spans; an empty table gives no row; other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "secrets")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = {**FORMS, "random": RANDOM}
    found = texts.select("doc_id", *[c for kind, p in patterns.items() for c in _places("text", kind, p)])
    found = found.select("doc_id", *[F.when(F.size(f"{kind}_found") > 0, _spans(kind))
                                     .otherwise(F.array().cast(_SPAN)).alias(kind) for kind in patterns])
    secret = F.filter("assign", lambda x: F.length(F.regexp_extract(x["value"], ASSIGNED, 1)) >= 12)
    found = found.select("doc_id", F.concat(secret, "access", "hex").alias("known"), "random")
    outside = F.filter("random", lambda x: x["value"].rlike("[A-Za-z]") & ~F.exists(
        "known", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    found = found.select("doc_id", F.transform("known", lambda x: x.dropFields("value")).alias("known"),
                         outside.alias("random"))
    found.select("doc_id", "known", F.expr(f"""transform(random, x -> named_struct(
        'start', x.start, 'rank', x.rank, 'end', x.end, 'band', int(log2(x.end - x.start)),
        'level', int(-10 * log10({randomness("x.value")}))))""").alias("random")).write.parquet(path)
    found = spark.read.parquet(path)

    counts = found.select(F.explode("random").alias("r")).groupBy("r.band", "r.level").count().collect()
    least = ordinary_levels([tuple(r) for r in counts], discovery_rate)
    if least:
        limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
        random = F.filter("random", lambda x: x["level"] < F.coalesce(limit[x["band"]], F.lit(10_000)))
    else:
        random = F.col("random")
    random = F.transform(random, lambda x: x.dropFields("band", "level"))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def ordinary_levels(counts: list[tuple[int, int, int]], rate: float) -> dict[int, int]:
    """By band of lengths, the least level at which strings are taken for ordinary text.

    A level is -10 log10 of a string's probability, rounded down; ``counts`` has the strings of each band
    and level, a few thousand rows for any corpus. This is Benjamini and Hochberg's step-up rule: the
    largest probability p that is at most ``rate`` times the share of strings at or below p.
    """
    out = {}
    for band in {b for b, _, _ in counts}:
        own = sorted(((level, n) for b, level, n in counts if b == band), reverse=True)
        total, below = sum(n for _, n in own), 0
        for level, n in own:
            below += n
            if 10 ** (-level / 10) <= rate * below / total:
                out[band] = level
    return out


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``find_secrets`` in ``text`` replaced by ``mark``.

    All columns stay as they are, but for ``text`` and, if there is one, ``n_chars``. Overlapping spans
    are replaced as one. Null texts stay null. Rows of one ``doc_id`` have one text.
    """
    spans = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("__doc"), F.col("spans").alias("__spans"))
    # written, so that Spark knows their size and doesn't shuffle the texts for a few of them
    spans = stored(spans.dropDuplicates(["__doc"]), work_dir(docs.sparkSession, "secret-spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["__doc"], "left")
    text = F.aggregate(
        "__spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda s, x: F.when(x["end"] <= s["at"], s).otherwise(F.struct(
            x["end"].alias("at"), F.concat(s["text"], F.when(
                (x["start"] >= s["at"]), F.concat(F.substring(F.col("text"), s["at"] + 1, x["start"] - s["at"]), F.lit(mark))
            ).otherwise(F.lit(""))).alias("text"))),
        lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(text)
    out = joined.withColumn("text", text).drop("__doc", "__spans")
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
