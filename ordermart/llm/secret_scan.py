"""Finding secrets in texts by patterns and by sliding-window entropy, and blacking them out."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

#: Kinds of secrets with a fixed form: name, pattern, group whose length counts, least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: The same kinds where a quick look finds whether a text has any.
_HINTS = {"assign": PATTERNS[0][1], "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: Character classes of candidates, tried in order: all characters match the pattern,
#: and a window has at least so many bits of entropy per character.
CLASSES = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", 3.6),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+$", 3.9),
)
#: Words that tell that what they are attached to is no secret.
EXAMPLE = r"(?i)example|sample|placeholder|changeme|your[_-]?(key|token|secret)"
#: Candidates that look random but are no secrets.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # identifiers in UUID form
    EXAMPLE,
    r"(?i)0123456789|abcdefghij",
    r"^(sha(1|256|384|512)|md5)[-=]",  # checksums that name their function
    r"^/?([a-z0-9_-]{1,15}/)+[a-z0-9_-]{0,15}$",  # paths
)
#: A whole checksum that names its function, in hexadecimal digits or base64.
_CHECKSUM = (
    r"(?:md5[-=](?:[0-9A-Fa-f]{32}|[A-Za-z0-9+/]{22}={0,2})|sha1[-=](?:[0-9A-Fa-f]{40}|[A-Za-z0-9+/]{27}=?)"
    r"|sha256[-=](?:[0-9A-Fa-f]{64}|[A-Za-z0-9+/]{43}=?)|sha384[-=](?:[0-9A-Fa-f]{96}|[A-Za-z0-9+/]{64})"
    r"|sha512[-=](?:[0-9A-Fa-f]{128}|[A-Za-z0-9+/]{86}={0,2}))(?![A-Za-z0-9+/=])"
)
#: What a candidate is made of: sections between = and /, and in them parts between _ and -. Checksums stay whole.
SECTION = rf"{_CHECKSUM}|[A-Za-z0-9+_-]{{{WINDOW},}}+"
PART = rf"{_CHECKSUM}|[A-Za-z0-9+]{{{WINDOW},}}+"
MARK = "[SECRET]"


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` from left to right, with their places in code points; short ones are dropped after matching.

    The pieces between the matches tell where each match begins.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), sized.alias("sized"))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,match:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["match"].alias("match"))
        spans = F.when(F.length(x["sized"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(_HINTS.get(kind, pattern)), F.aggregate(steps, first, step, lambda s: s["spans"])).otherwise(empty)


def window_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    With c the count of a character in the window, the entropy is log2(window) less the
    sum of c * log2(c) over the window size. As the window moves on by one, only the counts of
    the character that leaves and of the one that enters change the sum. NULL for
    strings shorter than the window.
    """
    def marginal(count: Column) -> Column:
        """What the last of ``count`` equal characters adds to the sum."""
        return count * F.log2(count) - F.when(count > 1, (count - 1) * F.log2(count - 1)).otherwise(0.0)

    def lowest_sum(chars: Column) -> Column:
        def count(start: Column, size: Column | int, char: Column) -> Column:
            return F.size(F.filter(F.slice(chars, start, size), lambda c: c == char))

        def step(state: Column, i: Column) -> Column:
            leaves = F.when(i > window, marginal(count(i - window, window, F.get(chars, i - window - 1)))).otherwise(0.0)
            since = F.greatest(i - window + 1, F.lit(1))
            total = state["sum"] - leaves + marginal(count(since, i - since + 1, F.get(chars, i - 1)))
            least = F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(total.alias("sum"), least.alias("least"))

        first = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
        return F.aggregate(F.sequence(F.lit(1), F.length(candidate)), first, step, lambda s: s["least"])

    # The candidate is split once, as the only member of an array, and not again for each step.
    least = F.transform(F.array(F.split(candidate, "")), lowest_sum)[0]
    return F.when(F.length(candidate) >= window, math.log2(window) - least / window)


def _is_random(candidate: Column) -> Column:
    """Whether a candidate's class, entropy and the allow-list make it a secret."""
    least = F.coalesce(*[F.when(candidate.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed |= candidate.rlike(pattern)
    return F.when(least.isNull() | allowed, False).otherwise(window_entropy(candidate) >= least)


def _pieces(span: Column, pattern: str) -> Column:
    """Matches of ``pattern`` within a span, with their places in the text."""
    found = _spans(span["match"], "entropy", len(PATTERNS), pattern, 0, WINDOW)
    return F.transform(found, lambda s: F.struct(
        (span["start"] + s["start"]).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"),
        (span["start"] + s["end"]).alias("end"), s["match"].alias("match")))


def _random_spans(candidates: Column) -> Column:
    """The candidates that are secrets, and of the others the sections or parts that are.

    A key behind a name, as in session=<key>, is of another class than the two together. An example word
    speaks for its own section only.
    """
    def of_section(s: Column) -> Column:
        parts = F.filter(_pieces(s, PART), lambda p: _is_random(p["match"]))
        return F.when(_is_random(s["match"]), F.array(s)).when(~s["match"].rlike(EXAMPLE), parts).otherwise(F.slice(F.array(s), 1, 0))

    def of_candidate(s: Column) -> Column:
        return F.when(_is_random(s["match"]), F.array(s)).otherwise(F.flatten(F.transform(_pieces(s, SECTION), of_section)))

    return F.flatten(F.transform(candidates, of_candidate))


def scan(docs: DataFrame) -> DataFrame:
    """Add ``base`` and ``entropy``, the secrets in each text, to ``docs`` (with a column text).

    Both are arrays of (start, rank, kind, end, match) in order of place: start and end count code points,
    end exclusive. ``base`` has the matches of PATTERNS. ``entropy`` has strings whose characters
    are spread like random ones within some window, unless allow-listed, also behind a name or within a path. NULL and empty texts have
    none. Columns that have these names already are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [_spans(text, kind, i, pattern, group, least) for i, (kind, pattern, group, least) in enumerate(PATTERNS)]
    candidates = _spans(text, "entropy", len(PATTERNS), CANDIDATE, 0, WINDOW)
    return docs.withColumns({
        "base": F.array_sort(F.concat(*kinds)),
        "entropy": _random_spans(candidates),
    })


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in its text replaced by a mark; overlapping secrets get one.

    All rows and columns stay, and texts without secrets stay as they are.
    """
    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        kept = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(new, F.concat(state["out"], kept, F.lit(MARK))).otherwise(state["out"]).alias("out"),
        )

    found = scan(docs.select("*", F.struct("*").alias("_row")))
    spans = F.array_sort(F.concat("base", "entropy"))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, first, step, lambda s: F.concat(
        s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    clean = F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))
    return found.select(*[clean.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def _told(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in all documents: counts per kind, and where they are.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the list of patterned secrets as
    kind:start:end) and spans (the same list with high-entropy strings added).
    """
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_told(F.col("base")), 256).alias("base_sha256"),
        _told(F.array_sort(F.concat("base", "entropy"))).alias("spans"),
    )
