"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything is SQL functions.  Patterns that could scan a long run again and again are
written so that a match only starts where such a run starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.common import text_or_empty
from logtally.llm.spans import tagged, with_matches, with_nearby, written

LOCAL_PART = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers as long as their country prescribes, so that a word behind one is no part of it."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})\b"


# Kinds that count by their form and checksum alone.
BASE_PATTERNS = {
    "email": rf"(?:(?<!{LOCAL_PART})|\G){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Kinds that need a score: pattern, score before context, and words nearby that raise it.
SCORED_PATTERNS = {
    "iban": (_iban_pattern(), 0.6, "iban|account|konto|cuenta|compte"),
    "national_id": (r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", 0.3, "ssn|social security|tax id|passport"),
    "local_phone": (r"(?<![0-9+\x20-])(?<!\P{L}\.)\x20?\(?0[0-9]{1,4}\)?[\x20/-][0-9][0-9\x20-]{4,10}[0-9]\b", 0.2, "phone|tel|call|fax|mobile|telefon|téléphone|teléfono"),
}
# A number right after such a word is of another kind, whatever its neighbours are.
OTHER_NUMBER = (
    r"\b(?:order|invoice|ticket|case|item|article|part|serial|version|bestellung|auftrag|rechnung|artikel|pedido|factura|commande|facture)"
    r"(?:\s+(?:no|nr|number|id))?[\s.:#(-]*$"
)
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
ACCEPTED_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether at most 20 digits end in a valid Luhn check digit."""
    padded = F.lpad(digits, 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        total = total + (digit if place % 2 == 0 else digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def mod97(code: Column) -> Column:
    """Whether an account number, spaces ignored, passes the mod-97 check: its first four
    characters move to the end, letters count from 10, and the number leaves 1."""
    bare = F.regexp_replace(code, " ", "")
    moved = F.concat(F.substring(bare, 5, 64), F.substring(bare, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.ascii(char)
        return F.when(value < 65, (rest * 10 + value - 48) % 97).otherwise((rest * 100 + value - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "ip": lambda: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda: F.length(digits).between(12, 19) & luhn(digits),
        "phone": lambda: F.length(digits).between(9, 15),
        "iban": lambda: mod97(match),
    }.get(kind, lambda: F.lit(True))()


def _accepts(kind: str) -> Callable[[Column], Column]:
    """The condition that a proposed span of this kind must meet."""
    if kind in BASE_PATTERNS:
        return lambda span: _confirmed(kind, span["match"])
    _, score, words = SCORED_PATTERNS[kind]

    def scored(span: Column) -> Column:
        named = rf"\b(?:{words})\b"
        own, left, right = F.lower(F.right(span["before"], F.lit(CONTEXT_CHARS))), F.lower(span["left"]), F.lower(span["right"])
        near = own.rlike(named) | ((left.rlike(named) | right.rlike(named)) & ~left.rlike(OTHER_NUMBER))
        total = F.lit(score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
        return _confirmed(kind, span["match"]) & (total >= ACCEPTED_SCORE)

    return scored


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data in every text.

    Returns the id and one array of spans per kind: ``email``, ``ip``, ``card``,
    ``phone``, ``iban``, ``national_id`` and ``local_phone``, each with ``start``, ``end``
    (code points, end exclusive), ``match`` and ``before``.  The last three appear where
    form, checksum and the words around them score high enough; they also have ``left``
    and ``right``, the text around them.

    One row per input row; null or empty texts and texts without findings have empty
    arrays.  Other columns of ``docs`` are ignored, whatever their names.
    """
    df = docs.select(F.col(id_col).alias("__id"), text_or_empty(text_col).alias("__text"))
    text = F.col("__text")
    for kind, pattern in BASE_PATTERNS.items():
        needs = {"email": "@", "phone": "+", "ip": "."}.get(kind)
        df = with_matches(df, kind, "__text", pattern, text.contains(needs) if needs else None)
        df = df.withColumn(kind, F.filter(kind, _accepts(kind)))
    for kind, (pattern, _, _) in SCORED_PATTERNS.items():
        df = with_nearby(with_matches(df, kind, "__text", pattern), kind, "__text", CONTEXT_CHARS)
        df = df.withColumn(kind, F.filter(kind, _accepts(kind)))
    return df.drop("__text").withColumnRenamed("__id", id_col)


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts of the base kinds, a digest of their places, and all places as text."""
    base = [tagged(kind, kind, i) for i, kind in enumerate(BASE_PATTERNS)]
    scored = [tagged(kind, kind, len(base) + i) for i, kind in enumerate(SCORED_PATTERNS)]
    return found.select(
        id_col,
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(written(F.concat(*base)), 256).alias("base_sha256"),
        written(F.concat(*base, *scored)).alias("spans"),
    )
