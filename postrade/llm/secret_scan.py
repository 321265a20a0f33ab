"""Secret scanning with built-in SQL functions only.

Known forms of secrets are found by patterns. Other candidate strings are judged by the
Shannon entropy of a window that slides over them, against what random keys of their alphabet
reach; words run together and names are told apart by their pairs of letters. The counts of
characters behind the entropy are carried along, one character in and one out at each step.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postrade.llm.stages import stored

_ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Kind, pattern; spans that start together are listed in this order.
KNOWN_FORMS = [("assign", _ASSIGN), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}")]
MIN_ASSIGNED_CHARS = 6
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Long candidates are judged in overlapping pieces of this many characters.
PIECE = 256


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made only of ``members`` that also hold all of ``needs`` are judged by
    ``min_entropy`` bits a character."""

    members: str
    needs: tuple[str, ...]
    min_entropy: float


# The first class that fits a candidate judges it. About 99 of 100 windows of random
# characters reach the limit of their alphabet: hexadecimal digits, letters and digits,
# letters of both cases, base32, letters of one case. Digits alone are numbers.
CLASSES = [
    CharacterClass("[0-9a-fA-F]+", ("[0-9]", "[a-fA-F]"), 2.9),
    CharacterClass("[A-Za-z0-9+/_=-]+", ("[0-9]", "[a-z]", "[A-Z]"), 3.64),
    CharacterClass("[A-Za-z0-9+/_=-]+", ("[a-z]", "[A-Z]"), 3.55),
    CharacterClass("[A-Za-z0-9+/_=-]+", ("[0-9]", "[A-Za-z]"), 3.34),
    CharacterClass("[A-Za-z0-9+/_=-]+", ("[A-Za-z]",), 3.2),
]
# Words run together reach these limits too, but most of their neighbouring letters are
# pairs that are common in European languages; of random letters one pair in six is.
COMMON_PAIRS = (
    "th he in on er te re at es ti en se ed nt io me al ar an or st le it de ct nd ec ta et ce ra as co ri is ss pe ne ha tr "
    "si la nc fo ns ca ll am li na ic no em ma ro un ut ve ac di us el ng ch ou ei ie ue ea eu au qu ai ge be ho sh ly "
    "lo il ur om ol id ad do to wi so mo po pr su ul ni ig ir os ht sc"
).split()
WORDLIKE_PAIRS = 8
# Names of parts, dated or numbered, hold more short forms. Of some 1,400 such names in program
# texts 1 in 200 has a stretch with fewer pairs than this; of random keys behind a prefix 97 in 100.
NAME = r"[A-Za-z]+([/_=-]+([A-Za-z]+|[0-9]{1,8}))+"
NAMELIKE_PAIRS = 6
# Fewer letters than this tell nothing about a name, and are no key either.
MIN_NAME_LETTERS = 12
# Whole candidates that are no secrets: UUIDs, runs of the alphabet, and placeholders.
ALLOWED = [
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*(?i:abcdefghij|0123456789|example|placeholder).*",
]


def _hits(text: Column, pattern: str) -> Column:
    """Every match with the number of characters since the match before it."""
    pattern = F.lit(pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, gaps, lambda hit, gap: F.struct(gap.alias("gap"), hit.alias("hit")))
    # split gives one piece more than there are matches.
    return F.when(F.regexp_like(text, pattern), F.slice(pairs, F.lit(1), F.size(found)))


def _n_log_n(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)


def max_window_entropy(text: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits a character, of ``window`` consecutive
    characters; 0 for shorter text.

    With n(c) the count of character c, the entropy is log2(window) - sum n(c) log2 n(c)
    / window, so one step changes two counts and two terms of the sum.
    """

    def place(state: Column, i: Column) -> Column:
        return F.array_position(state["chars"], F.substring(text, i, F.lit(1))).cast("int")

    def step(state: Column, i: Column) -> Column:
        comes = place(state, i)
        goes = F.when(i > window, place(state, i - window)).otherwise(0)
        n_out = F.when(i > window, F.get(state["counts"], goes - 1)).otherwise(0)
        n_in = F.get(state["counts"], comes - 1) - (comes == goes).cast("int")
        total = state["total"] + _n_log_n(n_out - 1) - _n_log_n(n_out) + _n_log_n(n_in + 1) - _n_log_n(n_in)
        counts = F.transform(state["counts"], lambda n, k: n + (k + 1 == comes).cast("int") - (k + 1 == goes).cast("int"))
        least = F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(total.alias("total"), least.alias("least"), state["chars"].alias("chars"), counts.alias("counts"))

    chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)))
    start = F.struct(
        F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"), chars.alias("chars"), F.transform(chars, lambda c: F.lit(0)).alias("counts")
    )
    least = F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda s: s["least"])
    bits = F.log2(F.lit(float(window))) - least / window
    return F.when(F.length(text) >= window, bits).otherwise(0.0)


def reads_as_words(text: Column, window: int = WINDOW, least: int = WORDLIKE_PAIRS) -> Column:
    """Whether every stretch of ``window`` characters holds ``least`` common pairs of letters,
    so that a key between words still stands out. Shorter text needs fewer in proportion."""
    last = F.greatest(F.length(text) - window + 1, F.lit(1))
    starts = F.array_append(F.sequence(F.lit(1), last, F.lit(window // 4)), last)
    pairs = F.lit(f"(?i)(?={'|'.join(COMMON_PAIRS)})")
    needed = F.lit(least) * F.least(F.length(text) - 1, F.lit(window - 1))
    return F.forall(starts, lambda at: F.regexp_count(F.substring(text, at, F.lit(window)), pairs) * (window - 1) >= needed)


def is_name(text: Column) -> Column:
    """Whether ``text`` consists of parts with separators whose letters read as words."""
    letters = F.regexp_replace(text, "[^A-Za-z]+", "")
    wordlike = (F.length(letters) < MIN_NAME_LETTERS) | reads_as_words(letters, least=NAMELIKE_PAIRS)
    return text.rlike(f"^{NAME}$") & wordlike


def _random_looking(candidates: DataFrame, allowed: list[str]) -> DataFrame:
    """The candidates (row, start, end, hit) that no allowed form covers, that don't read
    as words and whose entropy reaches the limit of their class."""
    limit = F.lit(None).cast("double")
    for c in reversed(CLASSES):
        fits = F.col("hit").rlike(f"^{c.members}$")
        for need in c.needs:
            fits &= F.col("hit").rlike(need)
        limit = F.when(fits, c.min_entropy).otherwise(limit)
    judged = candidates.withColumn("limit", limit).where("limit IS NOT NULL")
    for form in allowed:
        judged = judged.where(~F.col("hit").rlike(f"^(?:{form})$"))
    judged = judged.where(~is_name(F.col("hit")) & ~reads_as_words(F.col("hit")))
    starts = F.sequence(F.lit(1), F.greatest(F.length("hit") - WINDOW + 1, F.lit(1)), F.lit(PIECE - WINDOW + 1))
    pieces = judged.withColumn("at", F.explode(starts)).withColumn("piece", F.substring("hit", F.col("at"), F.lit(PIECE)))
    high = pieces.where(max_window_entropy(F.col("piece")) >= F.col("limit"))
    return high.select("row", "start", "end").distinct()


def find_secrets(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """One row for each row of ``docs`` with its spans.

    Reads ``doc_id`` and ``text``; returns ``doc_id`` and ``spans``, an array of (start,
    rank, kind, end) in order of start, then kind: assign, access, hex, entropy.
    Positions count characters, the end is exclusive. Known forms always stay; ``allowed``
    forms suppress only spans found by entropy, and so does a known form that covers
    them. Null or empty text has no spans; repeated rows are each reported.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = [*KNOWN_FORMS, ("entropy", CANDIDATE)]
    # The row number is fixed once it is stored; text stays behind.
    rows = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text")).select(
            "row", "doc_id", *(_hits(F.col("text"), pattern).alias(kind) for kind, pattern in forms)
        ),
        "secret-candidates",
    )
    found = None
    for rank, (kind, _) in enumerate(forms):
        hits = rows.select("row", F.posexplode(kind).alias("i", "found")).select("row", "i", "found.*")
        hits = hits.select(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), "*")
        found = hits if found is None else found.unionAll(hits)
    end = F.sum(F.col("gap") + F.length("hit")).over(Window.partitionBy("row", "rank").orderBy("i"))
    placed = stored(
        found.withColumn("end", end).withColumn("start", F.col("end") - F.length("hit")).drop("gap", "i"), "secret-spans"
    )
    known = placed.where(F.col("kind") != "entropy").where(
        (F.col("kind") != "assign") | (F.length(F.regexp_extract("hit", _ASSIGN, 2)) >= MIN_ASSIGNED_CHARS)
    ).select("row", "start", "rank", "kind", "end")
    random = _random_looking(placed.where("kind = 'entropy'"), allowed)
    covered = known.select("row", F.col("start").alias("known_start"), F.col("end").alias("known_end"))
    random = random.join(
        covered, (random.row == covered.row) & (random.start >= F.col("known_start")) & (random.end <= F.col("known_end")), "left_anti"
    )
    spans = known.unionAll(
        random.select("row", "start", F.lit(len(KNOWN_FORMS)).alias("rank"), F.lit("entropy").alias("kind"), "end")
    )
    by_row = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return rows.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
