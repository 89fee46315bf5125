"""Finds personal data: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is a DataFrame expression. A pattern's matches and the texts between
them give each span's place, so a text is read twice per kind at most, however
many matches it has.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanread.llm.tables import table

#: Characters before and after a span in which context words count.
NEARBY = 40
#: What a context word adds to the score of a span.
CONTEXT = 0.3
#: Spans with a lower score are dropped.
LEAST_SCORE = 0.5

#: Lengths of international bank account numbers by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ CY DO GT HU LB PL", 29: "BR PS QA UA", 30: "JO KW MU", 31: "MT",
}


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a string of digits is the right check digit."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i + 1, F.lit(1)).cast("int") * (i % 2 + 1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether the check digits of an international account number without blanks are right."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def take(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(account)), F.lit(0), take) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` must not look again at text that it has rejected, or long texts
    take time with the square of their length. ``score`` is that of a confirmed
    span without any of the words in ``context`` nearby. Texts without ``sign``
    are not searched; by default, that is two digits close together.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    sign: str | None = None

    def matches(self, text: Column, numbers: Column) -> Column:
        """All matches of the pattern, confirmed or not; null if there can be none."""
        return F.when(numbers if self.sign is None else text.contains(self.sign), F.regexp_extract_all(text, F.lit(self.pattern), F.lit(0)))


def _iban_pattern() -> str:
    forms = [f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items()]
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


#: The first four are always reported; the others need a checksum or a context word. Spans with the same start are listed in this order.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, "mail|contact|write|kontakt|correo", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: F.forall(F.split(m, r"\."), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")), 0.5, "address|server|host|client|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda m: F.when(F.length(digits(m)).between(14, 19), luhn(digits(m))).otherwise(False), 0.6, "card|visa|credit|debit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15), 0.6, "phone|tel|call|fax|mobile|anruf|appel|llam", "+"),
    Kind("iban", _iban_pattern(), lambda m: mod_97(F.replace(m, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", r"\+?\(?[0-9][ ()0-9-]{5,}[0-9]", lambda m: ~m.startswith("+") & F.length(digits(m)).between(7, 12), 0.2, r"(?:tele)?phone\b|\btel\b|\bfax\b|\bmobile\b|telefon|téléphone|teléfono"),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3, r"\bssn\b|social security|tax id"),
)
ALWAYS = ("email", "ip", "card", "phone")


def running_sums(numbers: Column, block: int = 256) -> Column:
    """The sum of each number of an array and those before it, worked out in blocks, as appending copies an array."""
    sums = lambda part, before: F.aggregate(part, F.array(before), lambda a, n: F.concat(a, F.array(F.element_at(a, -1) + n)))
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda at: F.slice(numbers, at, F.lit(block)))
    zero = F.lit(0).cast("long")
    before = sums(F.transform(blocks, lambda b: F.aggregate(b, zero, lambda a, n: a + n)), zero)
    return F.flatten(F.transform(blocks, lambda b, i: F.slice(sums(b, F.get(before, i)), F.lit(2), F.lit(block))))


def spans_of(kind: Kind, rank: int) -> Column:
    """The confirmed spans of a kind, from the columns of its matches, the texts between them and their ends."""
    found, between, ends = (F.col(f"{part}_{kind.name}") for part in ("found", "between", "ends"))

    def span(match: Column, i: Column) -> Column:
        near = F.concat_ws("\n", F.right(F.get(between, i), F.lit(NEARBY)), F.left(F.get(between, i + 1), F.lit(NEARBY)))
        score = F.when(near.rlike(f"(?i){kind.context}"), min(1.0, kind.score + CONTEXT)).otherwise(kind.score)
        end = F.get(ends, i)
        return F.struct((end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), F.when(kind.confirmed(match), score).alias("score"))

    return F.transform(found, span)


def find_personal_data(documents: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Finds personal data in the column ``text`` of every row.

    Returns ``row`` (a struct of the other columns, whatever their names) and
    ``spans``, an array of start, end, kind and score in order of their start.
    Spans count characters and exclude their end; those of different kinds may
    overlap. Null and empty texts have no spans; repeated rows are searched
    alike.
    """
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    found = documents.select(F.struct(*rest).alias("row"), text.alias("text"), text.rlike("[0-9].{0,2}[0-9]").alias("numbers"))
    # Each step is a column of its own, so that none is worked out once for every match.
    found = found.withColumns({f"found_{k.name}": k.matches(F.col("text"), F.col("numbers")) for k in KINDS})
    there = {k.name: F.size(f"found_{k.name}") > 0 for k in KINDS}
    found = found.withColumns({f"between_{k.name}": F.when(there[k.name], F.split("text", k.pattern, -1)) for k in KINDS})
    step = lambda k: F.transform(f"found_{k}", lambda m, i: (F.length(F.get(f"between_{k}", i)) + F.length(m)).cast("long"))
    found = found.withColumns({f"ends_{k}": F.when(there[k], step(k)) for k in there})
    found = found.withColumns({f"ends_{k}": F.when(there[k], running_sums(F.col(f"ends_{k}"))) for k in there})
    spans = F.concat(*[F.when(there[k.name], spans_of(k, i)).otherwise(F.array()) for i, k in enumerate(KINDS)])
    kept = F.array_sort(F.filter(spans, lambda s: s["score"] >= least_score))
    return found.select("row", F.transform(kept, lambda s: s.dropFields("rank")).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans that are always reported, and all spans."""
    found = find_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    always = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select("row.doc_id", *map(count, ALWAYS), F.sha2(listed(always), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
