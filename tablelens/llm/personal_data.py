"""Personal data in texts: patterns propose spans, checks confirm them, context words decide.

Only Spark SQL functions run here. The patterns take each character once (possessive loops, and
matches start at the end of the previous one or where a run of their characters begins), so very
long runs neither overflow the stack nor take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SCORE = 0.5
CONTEXT_CHARS = 60


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits, every second one from the right doubled, sum up to a multiple of ten."""

    def value(char: Column, place: Column) -> Column:
        digit = F.coalesce(char.try_cast("int"), F.lit(0))
        return F.when(place % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _mod_97(account: Column) -> Column:
    """Whether the account number, first four characters last and A as 10 to Z as 35, leaves 1 by 97."""
    turned = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        digit = char.try_cast("int")
        letter = (rest * 100 + F.ascii(char) - 55) % 97
        return F.when(char == "", rest).when(digit.isNotNull(), (rest * 10 + digit) % 97).otherwise(letter)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _is_ip(match: Column) -> Column:
    def is_byte(part: Column) -> Column:
        value = F.ltrim(part, F.lit("0"))
        return (F.length(value) <= 3) & (F.coalesce(value.try_cast("int"), F.lit(0)) <= 255)

    return F.forall(F.split(match, "[.]"), is_byte)


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & _luhn(_digits(match))


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "), F.lit(""))
    return F.length(account).between(15, 34) & _mod_97(account)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A match of ``pattern`` that passes ``check`` scores ``score``, and ``lift`` more if the
    ``context`` pattern is found in the text just before it, earlier matches included, or the
    ``after`` pattern in the text that follows, up to the first characters of the next match. Spans of ``MIN_SCORE`` count. Texts without the
    characters in ``needs`` can't have a match and aren't searched.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 1.0
    lift: float = 0.0
    context: str = ""
    after: str = ""
    needs: str = ""


BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", needs="@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(10, 15), needs="+"),
)
OTHER_KINDS = (
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]{4}){2,7}+(?:\x20?+[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", _is_iban),
    Kind(
        "ssn", r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])",
        needs="-", score=0.3, lift=0.4, context=r"(?i)\b(?:ssn|social\s+security|tax\s+id|taxpayer)\b",
        after=r"(?i)^[^\n]{0,20}\b(?:ssn|social\s+security|tax\s+id|taxpayer)\b(?!(?:\s*(?:number|no[.]?|is|[:=#]))*\s*[0-9])",
    ),
    Kind(
        "secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+(?![A-Za-z0-9_/+-])",
        score=0.3, lift=0.4,
        context=r"(?i)(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key|private[_ -]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?$",
    ),
)

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, with places in code points.

    Splitting a text by the pattern gives what stands between its matches; the lengths of these
    gaps and of the matches add up to the places.
    """
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    columns = [gaps.alias("gap"), matches.alias("match")]
    if kind.after:
        columns += [F.slice(gaps, F.lit(2), F.size(gaps)).alias("next"), F.slice(matches, F.lit(2), F.size(gaps)).alias("then")]
    parts = F.arrays_zip(*columns)

    def step(state: Column, part: Column) -> Column:
        match = part["match"]
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(match), F.lit(0))
        score, before = F.lit(kind.score), F.lit("")
        if kind.context:
            before = F.right(F.concat(state["before"], part["gap"]), F.lit(CONTEXT_CHARS))
            near = before.rlike(kind.context)
            if kind.after:
                follows = F.concat(F.left(part["next"], F.lit(CONTEXT_CHARS)), F.coalesce(F.left(part["then"], F.lit(3)), F.lit("")))
                near = near | F.coalesce(follows.rlike(kind.after), F.lit(False))
            score = score + F.when(near, kind.lift).otherwise(0.0)
            before = F.concat(before, F.coalesce(F.right(match, F.lit(CONTEXT_CHARS)), F.lit("")))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score")
        )
        confirmed = match.isNotNull() & (score >= MIN_SCORE) & kind.check(match)
        spans = F.when(confirmed, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), before.alias("before"), spans.cast(_SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(_SPANS).alias("spans"))
    found = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(text.contains(kind.needs), found).otherwise(F.array().cast(_SPANS)) if kind.needs else found


def personal_data(docs: DataFrame, kinds: Sequence[Kind] = BASE_KINDS + OTHER_KINDS) -> DataFrame:
    """``doc_id`` and ``spans`` of every document, ordered by start and then by kind as listed.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``. Spans
    of one kind don't overlap; those of different kinds may. Reads ``doc_id`` and ``text`` and
    ignores other columns. A null or empty text has no spans; repeated rows are searched each; an
    empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *(_spans(text, kind, i).alias(f"of_{i}") for i, kind in enumerate(kinds)))
    return found.select("doc_id", F.sort_array(F.concat(*(f"of_{i}" for i in range(len(kinds))))).alias("spans"))


def span_list(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: Kind) -> Column:
    """How many of a document's ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind.name)).cast("long")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every stored document: counts, places, and a checksum of the common kinds."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    counts = [count_of(kind).alias(f"n_{kind.name}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
