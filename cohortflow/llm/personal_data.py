"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Plain forms (e-mail and IP addresses, payment cards, international phone
numbers) are reported wherever they are well formed. Further forms are only
reported when a checksum or the words before them speak for them: IBANs, cards
that run into other digits, national phone and social security numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
MIN_SCORE = 0.6
# Characters before a span in which context words count.
CONTEXT = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits matches from its start or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Length of the IBANs of each country.
_IBAN_LENGTHS = {country: int(length) for length, countries in (x.split(":") for x in """
15:NO 16:BE 18:DK,FI,FO,GL,NL 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA
23:AE,GI,IL,IQ,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:FR,GR,IT,MC,MR,SM
28:AL,AZ,BY,CY,DO,GT,HU,LB,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU 31:MT,SC 32:LC""".split())
    for country in countries.split(",")}
_LOCAL_PHONE = re.compile(r"(?<![\w+])\(?[0-9]{2,5}\)?[ ./-][0-9][0-9 ./-]{4,12}[0-9](?!\w)")
_SSN = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")

# How card numbers are grouped, besides standing in one piece.
_LAYOUTS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3)}

_WORDS = {
    "card": frozenset("card visa mastercard amex credit debit karte carte tarjeta".split()),
    "phone": frozenset("phone tel telephone mobile cell fax call telefon handy téléphone teléfono móvil".split()),
    "ssn": frozenset("ssn social security".split()),
    "iban": frozenset("iban account konto compte cuenta bank bic".split()),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _ibans(text: str):
    """(start, end) of every IBAN. Capital words and numbers behind one look like
    more of its groups, so each end of a group may be the end of the IBAN."""
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1
        length = _IBAN_LENGTHS.get(m[0][:2])
        for end in [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]:
            number = text[m.start():end].replace(" ", "")
            if (len(number) == length if length else 15 <= len(number) <= 34) and mod97(number):
                yield m.start(), end
                at = end
                break


def _cards_within(row: str):
    """(start, end, in a usual layout) of card numbers that are whole groups of a
    longer row of digits. Where two overlap, the usual layout wins, then the first."""
    groups = [m.span() for m in re.finditer("[0-9]+", row)]
    digits, first, found = _digits(row), 0, []
    for i, (start, _) in enumerate(groups):
        sizes, length = [], 0
        for begin, end in groups[i:i + 19]:
            sizes.append(end - begin)
            length += end - begin
            if length > 19:
                break
            if length >= 12 and luhn(digits[first:first + length]):
                signs = {row[e] for _, e in groups[i:i + len(sizes) - 1]}
                found.append((len(sizes) > 1 and (tuple(sizes) not in _LAYOUTS or len(signs) > 1), start, end))
        first += sizes[0]
    chosen: list[tuple[int, int]] = []
    for unusual in (False, True):
        taken, k, done = sorted(chosen), 0, 0
        for odd, start, end in found:
            if odd != unusual or start < done:
                continue
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or end <= taken[k][0]:
                chosen.append((start, end))
                done = end
                yield start, end, not odd


def _emails(text: str):
    """Leftmost addresses, found from their @ sign."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _plain(text: str):
    """(start, kind, end) of every plain form."""
    for start, end in _emails(text):
        yield start, 0, end
    for m in _IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text):
        if 12 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield m.start(), 3, m.end()


def _weighed(text: str):
    """(start, kind, end, score) of forms that need a checksum or context."""

    def score(kind: str, start: int, base: float) -> float:
        near = re.findall(r"[^\W\d_]+", text[max(0, start - CONTEXT):start].lower())
        return min(1.0, base + 0.4 * (not _WORDS[kind].isdisjoint(near)))

    for start, end in _ibans(text):
        yield start, 4, end, score("iban", start, 0.6)
    for m in _SSN.finditer(text):
        yield m.start(), 5, m.end(), score("ssn", m.start(), 0.3)
    for m in _LOCAL_PHONE.finditer(text):
        if 7 <= len(_digits(m[0])) <= 12:
            yield m.start(), 3, m.end(), score("phone", m.start(), 0.3)
    for run in _CARD.finditer(text):
        if 12 <= len(number := _digits(run[0])) <= 19 and luhn(number):
            continue
        for start, end, usual in _cards_within(run[0]):
            yield run.start() + start, 2, run.start() + end, score("card", run.start() + start, 0.6 if usual else 0.3)


def find_spans(text: str | None) -> list[dict]:
    """All personal data of a text in order: kind, start and end in characters,
    score, and whether the form is plain. Weighed forms never overlap others."""
    text = text or ""
    found = [(*span, 1.0, True) for span in _plain(text)]
    # Plain spans may overlap one another; together they cover these stretches.
    starts, ends, last = [], [], 0
    for start, _, end, _, _ in sorted(found):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for start, kind, end, score in sorted(_weighed(text)) if _CARD.search(text) else ():
        before = bisect_left(starts, end)
        if score >= MIN_SCORE and start >= last and (not before or ends[before - 1] <= start):
            found.append((start, kind, end, score, False))
            last = end
    return [{"kind": KINDS[kind], "start": start, "end": end, "score": score, "plain": plain}
            for start, kind, end, score, plain in sorted(found)]


SPANS = "array<struct<kind:string,start:bigint,end:bigint,score:double,plain:boolean>>"


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``personal_data`` of spans (see ``find_spans``); a
    column of that name is replaced. A missing text has none."""

    @F.arrow_udf(SPANS)
    def search(text: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py()) for t in text], pa.list_(pa.struct([
            ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
            ("score", pa.float64()), ("plain", pa.bool_())])))

    return docs.withColumn("personal_data", search.asNondeterministic()("text"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many plain forms of each kind, a digest of
    those, and all spans as text (kind:start:end)."""
    plain = F.filter("personal_data", lambda s: s["plain"])
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return mark_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *map(number, KINDS[:4]), F.sha2(written(plain).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal_data")).alias("spans"))
