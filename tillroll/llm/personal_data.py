"""Personal data in texts: spans that a pattern proposes, a check confirms and the words before them make more or less likely.

E-mail addresses, IP addresses, payment cards and international phone numbers
have forms of their own and are always reported once their check holds. Forms
that other numbers share (short cards, national phone and insurance numbers)
are reported only if the words before them speak for it. All of it is built-in
column functions within the row: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# code points before a span in which words count, and the score from which a span is reported
NEARBY, ENOUGH = 40, 0.5
SPEAKS_AGAINST = "order|invoice|isbn|issn|serial|version|part|item|tracking|reference"
BLOCK = 500

# length of an international bank account number by country
ACCOUNT_LENGTHS = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
    "SM": 27, "TR": 26,
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _account_holds(match: Column) -> Column:
    """The number with its first four characters last and A to Z as 10 to 35 leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def add(left: Column, i: Column) -> Column:
        code = F.ascii(F.substr(turned, i, F.lit(1)))
        return F.when(code < 65, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """``gate`` must match any text that ``pattern`` finds something in; ``score`` is that of a span without context."""

    name: str
    pattern: str
    gate: str
    holds: Callable[[Column], Column]
    score: float
    speaks_for: str
    always: bool = False


# A run that a pattern begins with is tried once, from its start or from where the last match ended. That finds
# the same spans as trying every place in it, but takes no longer for a long run.
_LOCAL = "[A-Za-z0-9._%+-]"
_ACCOUNTS = "|".join(f"{country}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for country, n in ACCOUNT_LENGTHS.items())
_CHAIN = r"[0-9](?:[\x20-]?[0-9])++"

KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.8, "mail|contact|write|reply", always=True),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6,
         "ip|address|host|server|login", always=True),
    Kind("card", _CHAIN, r"[0-9](?:[\x20-]?[0-9]){15}",
         lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)), 0.7,
         "card|visa|mastercard|credit|debit|pay", always=True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), 0.7, "phone|call|tel|mobile|fax|whatsapp", always=True),
    Kind("account", rf"(?<![A-Za-z0-9])(?:{_ACCOUNTS})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
         _account_holds, 0.9, "iban|account|bank|transfer"),
    Kind("short_card", rf"(?<![+0-9]){_CHAIN}", r"[0-9](?:[\x20-]?[0-9]){12}",
         lambda m: F.length(_digits(m)).between(13, 15) & F.call_function("luhn_check", _digits(m)), 0.3, "card|amex|credit|debit"),
    Kind("national_phone", r"(?<![+0-9.)-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9.-])",
         r"[0-9]{3,4}[ .-]?[0-9]{3,5}", lambda m: F.length(_digits(m)).between(8, 12), 0.3,
         "phone|call|tel|mobile|fax|whatsapp"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         "[0-9]{3}-[0-9]{2}-[0-9]{4}", lambda m: F.lit(True), 0.3, "ssn|social security|insurance"),
)


def _totals(sizes: Column) -> Column:
    """0 and the running totals of ``sizes``."""
    return F.aggregate(sizes, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))


def _before(sizes: Column) -> Column:
    """For each of ``sizes`` the total of those before it, in blocks, as a long array is slow to extend one by one."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(sizes) / BLOCK).cast("int")),
                         lambda b: _totals(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))
    starts = _totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
    # there is one start more than blocks, for what would follow
    return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.coalesce(
        F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda n: n + start), F.array().cast("array<int>"))))


def find(docs: DataFrame, text: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with one more column ``found``: all spans as (kind, start, end, score), by kind and then by start.

    Places count code points from 0; ``end`` is the one after the last. Spans of
    one kind never overlap, those of two kinds can. A match that fails its check
    is dropped whole. NULL and empty texts have none. A column ``found`` that
    ``docs`` has already is replaced.
    """
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), body.alias("body"))
    has = {k.name: F.col("body").rlike(k.gate) for k in kinds}
    rows = rows.select("row", "body", *(F.when(has[k.name], F.regexp_extract_all("body", F.lit(k.pattern), F.lit(0))).alias(
        f"match_{k.name}") for k in kinds))
    for part, of in (("between", lambda k, m: F.split("body", k.pattern)),
                     ("before", lambda k, m: _before(F.transform(m, lambda x, i: F.length(x) + F.length(
                         F.get(F.col(f"between_{k.name}"), i)))))):
        rows = rows.select("*", *(F.when(F.size(f"match_{k.name}") > 0, of(k, F.col(f"match_{k.name}"))).alias(
            f"{part}_{k.name}") for k in kinds))

    def spans(k: Kind) -> Column:
        def span(match: Column, i: Column) -> Column:
            between = F.get(F.col(f"between_{k.name}"), i)
            start = F.get(F.col(f"before_{k.name}"), i) + F.length(between)
            words = F.lower(F.right(between, F.lit(NEARBY)))
            score = (F.lit(k.score) + F.when(words.rlike(rf"\b(?:{k.speaks_for})"), 0.3).otherwise(0.0)
                     - F.when(words.rlike(rf"\b(?:{SPEAKS_AGAINST})\b"), 0.3).otherwise(0.0))
            return F.when(k.holds(match), F.struct(
                F.lit(k.name).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2).alias("score")))
        found = F.array_compact(F.transform(f"match_{k.name}", span))
        if not k.always:
            found = F.filter(found, lambda s: s["score"] >= ENOUGH)
        return F.coalesce(F.when(F.size(f"match_{k.name}") > 0, found),
                          F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != "found"]
    return rows.select(*columns, F.concat(*(spans(k) for k in kinds)).alias("found"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, scores``.

    ``spans`` lists all spans as ``kind:start:end`` and ``scores`` their scores,
    joined by commas; ``base_sha256`` digests the list of the four kinds that
    are counted.
    """
    base = [k.name for k in KINDS if k.always]
    found = find(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")))

    def of(names: list[str]) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(names))
    return found.select(
        "doc_id", *(F.size(of([name])).cast("long").alias(f"n_{name}") for name in base),
        F.sha2(_written(of(base)), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
        F.array_join(F.transform("found", lambda s: s["score"].cast("string")), ",").alias("scores"))
