"""Find personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is a column expression over one text, so it runs inside the scan and needs no
shuffle. Quick substring tests keep the costly patterns off the texts without a candidate.

The patterns are written so that no part of a text is scanned twice: a run can only be
entered at its start or where the previous match ended, and is never given back. They match
exactly what the plain forms in ``PLAIN_PATTERNS`` match, but for digits too few for a card.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four basic kinds, in the order that breaks ties between spans with one start.
PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",  # shorter runs can't be a card
    "phone": PLAIN_PATTERNS["phone"],
    # Added kinds. A card here is one number of a longer run of digits and blanks.
    "card_in_run": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+(?![A-Za-z0-9_-])",
    "local_phone": r"(?<![0-9+.(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
}
BASIC = tuple(PLAIN_PATTERNS)
ORDER = (*BASIC, "iban", "secret", "local_phone")

# Words that make a candidate of the kind more likely when they stand shortly before it.
CONTEXT = {
    "card": "card|visa|mastercard|credit|karte|tarjeta|carte",
    "iban": "iban|account|konto|cuenta|compte",
    "secret": "token|secret|password|passwd|api[_ -]?key|apikey|bearer",
    "local_phone": "phone|tel|call|fax|mobile|telefon",
}
CONTEXT_CHARS = 40
# Long texts are handled in pieces of a few thousand characters. A piece ends where no pattern can
# match across: at a line end, or at a blank after a character that no pattern has before one.
PIECES = r"(?s).{4000}.*?(?:[^A-Z0-9\x20().@+%_-]\x20|\n)|.+"
# A candidate starts at its kind's score; a checksum it passes and a context word add to it.
PRIOR = {"card": 0.3, "iban": 0.3, "secret": 0.2, "local_phone": 0.3}
CHECKSUM_GAIN, CONTEXT_GAIN, THRESHOLD = 0.4, 0.4, 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether the digits of a string pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(number)), ""), lambda d: d.cast("int"))
    value = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(value, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number passes the mod-97 check (remainder 1)."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    letter = lambda c: F.ascii(c) - 55
    step = lambda a, c: F.when(c == "", a).when(c.rlike("[0-9]"), (a * 10 + F.ascii(c) - 48) % 97).otherwise(
        (a * 100 + letter(c)) % 97)
    return F.aggregate(turned, F.lit(0), step) == 1


def _once(value: Column, use) -> Column:
    """``use(value)``, computing the value once however often it is used, also inside lambda functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_ends(widths: Column) -> Column:
    """The sum of a short array's entries up to each one."""
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    return F.aggregate(widths, F.array().cast("array<int>"), lambda done, w: F.concat(done, F.array(last(done) + w)))


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of start (code points from 0) and value.

    The text between matches gives the positions that regular expressions in SQL don't report.
    """
    def placed(found):
        widths = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.length(gap) + F.length(m))
        return F.zip_with(found, _running_ends(F.slice(widths, 1, F.size(found))),
                          lambda m, e: F.struct((e - F.length(m)).alias("start"), m.alias("value")))

    return _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _spans(kind: str, matches: Column, keep, score, basic: bool) -> Column:
    return F.transform(F.filter(matches, keep), lambda m: F.struct(
        m["start"].alias("start"), F.lit(ORDER.index(kind)).alias("rank"),
        (m["start"] + F.length(m["value"])).alias("end"), F.lit(kind).alias("kind"),
        F.lit(basic).alias("basic"), score(m).cast("double").alias("score")))


def _hints(text: Column) -> dict[str, Column]:
    """Quick tests, for each pattern, of whether a text can have a match."""
    digits = text.rlike(r"[0-9](?:[\x20-]?[0-9]){13}")
    return {"email": text.contains("@"), "phone": text.contains("+"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": digits,
            "card_in_run": digits, "iban": text.rlike(r"[A-Z]{2}[0-9]{2}"), "local_phone": text.rlike(r"[0-9]{3}[.-][0-9]{4}"),
            "secret": F.lower(text).rlike(CONTEXT["secret"])}


def _any_hint(text: Column) -> Column:
    return F.coalesce(functools.reduce(operator.or_, _hints(text).values()), F.lit(False))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,basic:boolean,score:double>>")


def _piece_spans(text: Column, before: Column) -> Column:
    """Spans of one piece; ``before`` is the text that stands before it, for context words."""
    none, hints = _no_spans(), _hints(text)
    size = lambda m: F.length(_digits(m["value"]))
    sure = lambda m: F.lit(1.0)

    def context(kind):
        # (?s) lets the dot cross lines.
        return lambda m: F.lower(F.right(F.concat(before, F.substring(text, F.lit(1), m["start"])),
                                         F.lit(CONTEXT_CHARS))).rlike(CONTEXT[kind])

    def scored(kind, checksum=None):
        def score(m):
            gain = F.when(context(kind)(m), CONTEXT_GAIN).otherwise(0.0)
            if checksum is not None:
                gain = gain + F.when(checksum(m["value"]), CHECKSUM_GAIN).otherwise(-1.0)
            return F.least(F.lit(PRIOR[kind]) + gain, F.lit(1.0))
        return score

    basic = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: F.forall(
            F.split(m["value"], r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
            & F.forall(F.split(m["value"], r"\."), lambda p: F.coalesce(
                F.right(p, F.lit(9)).cast("int"), F.lit(0)) <= 255),
        "card": lambda m: size(m).between(14, 19) & luhn_valid(m["value"]),
        "phone": lambda m: size(m).between(10, 15),
    }
    found = [F.when(hints[kind], _spans(kind, _matches(text, PATTERNS[kind]), keep, sure, True)).otherwise(none)
             for kind, keep in basic.items()]
    more = [("card", "card_in_run", luhn_valid), ("iban", "iban", mod97_valid), ("secret", "secret", None),
            ("local_phone", "local_phone", None)]
    for kind, name, checksum in more:
        spans = _spans(kind, _matches(text, PATTERNS[name]), lambda m: F.lit(True), scored(kind, checksum), False)
        found.append(F.when(hints[name], F.filter(spans, lambda s: s["score"] >= THRESHOLD)).otherwise(none))
    return without_repeats(F.coalesce(F.array_sort(F.concat(*found)), none))


def without_repeats(spans: Column) -> Column:
    """Drop added spans that repeat a basic span of the same kind and place."""
    place = lambda s: F.struct(s["rank"], s["start"], s["end"])
    return _once(spans, lambda found: _once(
        F.transform(F.filter(found, lambda s: s["basic"]), place),
        lambda basics: F.filter(found, lambda s: s["basic"] | ~F.array_contains(basics, place(s)))))


def _pieces(text: Column) -> Column:
    """The text's pieces with their start and the end of the piece before."""
    def placed(found):
        tails = F.concat(F.array(F.lit("")), F.transform(found, lambda p: F.right(p, F.lit(CONTEXT_CHARS))))
        ends = _running_ends(F.transform(found, lambda p: F.length(p)))
        return F.transform(F.arrays_zip(found.alias("text"), ends.alias("end"), F.slice(tails, 1, F.size(found)).alias("before")),
                           lambda p: F.struct(p["text"].alias("text"), (p["end"] - F.length(p["text"])).alias("start"),
                                              p["before"].alias("before")))

    return _once(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)), placed)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text, sorted by start and kind.

    An array of structs: start, rank (of the kind), end (exclusive, in code points), kind,
    basic (found by the kind's plain pattern and check alone) and score. Null and empty
    texts have no spans. Basic spans are always kept; others need a score of ``THRESHOLD``.
    """
    moved = lambda s, by: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"),
                                   s["kind"].alias("kind"), s["basic"].alias("basic"), s["score"].alias("score"))
    return F.when(_any_hint(text), F.flatten(F.transform(_pieces(text), lambda p: F.transform(
        _piece_spans(p["text"], p["before"]), lambda s: moved(s, p["start"]))))).otherwise(_no_spans())


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and spans of every document. Other columns are ignored; rows stay as they are."""
    return documents.select("doc_id", personal_spans(F.col("text")).alias("spans"))


def _masked_piece(text: Column, spans: Column) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"),
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
            a["out"], F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        ).alias("out"))
    return _once(spans, lambda found: F.when(F.size(found) == 0, text).otherwise(F.aggregate(
        found, start, step, lambda a: F.concat(a["out"], F.substr(text, a["at"] + 1)))))


def redacted(text: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    return F.when(_any_hint(text), F.array_join(F.transform(
        _pieces(text), lambda p: _masked_piece(p["text"], _piece_spans(p["text"], p["before"]))), "")).otherwise(text)
