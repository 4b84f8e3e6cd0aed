"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, network addresses, social-security numbers,
dates and the names in e-mail addresses are found in the text, validated,
and replaced by another valid value of the same format.  The replacement is
a keyed Feistel permutation of the format's own domain: equal values get
equal pseudonyms in every document, different values never share one, and
who holds the key can go back.

Everything is a column expression, so the text stays in the JVM and no row
moves between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tables import fresh, quoted

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: What is looked for, in order of preference where two start at the same place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "ip": rf"(?<![0-9])(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9])(?!\.[0-9])",
    "date": r"(?<![0-9])(?<![0-9][-./])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2}"
    r"|(?:[01][0-9]/[0-3][0-9]|[0-3][0-9]/[01][0-9])/(?:19|20)[0-9]{2})(?![0-9])(?![-./][0-9])",
    "ssn": r"(?<![0-9])(?<![0-9]-)[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])(?!-[0-9])",
    # +1 or brackets mark a phone number; without them only a valid area code and exchange tell it from other digits.
    "phone": r"(?<![0-9+])(?:(?:\+1[ .-]?(?:\([0-9]{3}\)|[0-9]{3})|\([0-9]{3}\))[ .-]?[0-9]{3}[ .-]?"
    r"|[2-9][0-9]{2}[.-][2-9][0-9]{2}[ .-])[0-9]{4}(?![0-9])",
    "abroad": r"(?<![0-9])\+[2-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,5}\)?){2,6}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3} [0-9]{6} [0-9]{5})(?![0-9])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: The calendar repeats every 28 years between 1901 and 2096.  Such a cycle has 28 * 144 = 64 * 63 days up to the
#: 12th of their month, and 105 * 59 later ones: 221 in a year, 222 in a leap year.


def _text(value: str) -> str:
    """A Python string as a raw SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digits(m: str) -> str:
    return f"regexp_replace({m}, '[^0-9]', '')"


def _noise(key: str, kind: str, turn: str, value: str) -> str:
    """A non-negative number below 2^60 that depends on the key (SQL for it), the format, the turn and one half."""
    return f"cast(conv(substr(sha2(concat_ws('|', {key}, '{kind}', {turn}, {value}), 256), 1, 15), 16, 10) as bigint)"


def permuted(value: str, left: str, right: str, key: str, kind: str) -> str:
    """SQL that permutes 0 .. left*right-1: eight turns, each adding noise from one half to the other."""
    to_left, to_right = _noise(key, kind, "i", "s.r"), _noise(key, kind, "i", "s.l")
    return (
        f"aggregate(sequence(1, 8), named_struct('l', ({value}) div ({right}), 'r', ({value}) % ({right})), (s, i) -> "
        f"if(i % 2 = 1, named_struct('l', (s.l + {to_left}) % ({left}), 'r', s.r), "
        f"named_struct('l', s.l, 'r', (s.r + {to_right}) % ({right}))), s -> s.l * ({right}) + s.r)"
    )


def _relaid(m: str, digits: str, skip: str = "0") -> str:
    """`digits` written into the digit places of `m` after its first `skip` characters."""
    seen = f"length({_digits(f'substr({m}, {skip} + 1, j - {skip})')})"
    return (
        f"array_join(transform(sequence(1, length({m})), j -> if(j > {skip} and substr({m}, j, 1) rlike '[0-9]', "
        f"substr({digits}, {seen}, 1), substr({m}, j, 1))), '')"
    )


def _power(n: str) -> str:
    return f"cast(pow(10, {n}) as bigint)"


def _luhn(digits: str) -> str:
    """The Luhn sum of a digit string, modulo 10; 0 for a valid number."""
    digit = f"cast(substr({digits}, k, 1) as int)"
    return (
        f"(aggregate(sequence(1, length({digits})), 0L, (t, k) -> t + if((length({digits}) - k) % 2 = 1, "
        f"({digit} * 2) div 10 + ({digit} * 2) % 10, {digit})) % 10)"
    )


def _card(m: str, key: str) -> str:
    """First digit kept, the others permuted, the check digit worked out anew; numbers that fail the check stay."""
    d = _digits(m)
    n = f"(length({d}) - 2)"
    middle = permuted(f"cast(substr({d}, 2, {n}) as bigint)", _power(f"{n} div 2"), _power(f"{n} - {n} div 2"), key, "card")
    body = f"concat(substr({d}, 1, 1), lpad({middle}, {n}, '0'))"
    checked = f"element_at(transform(array({body}), b -> concat(b, (10 - {_luhn('concat(b, 0)')}) % 10)), 1)"
    relaid = f"element_at(transform(array({checked}), c -> {_relaid(m, 'c')}), 1)"
    return f"if({_luhn(d)} = 0, {relaid}, {m})"


def _phone(m: str, key: str) -> str:
    """Area code, exchange and line permuted together; the country code and the punctuation stay.

    All ten-digit numbers are covered.  Area codes and exchanges from 200 up
    are valid and stay so; lower ones stay below 200.
    """
    d = f"right({_digits(m)}, 10)"
    area, exchange = (f"cast(substr({d}, {at}, 3) as bigint)" for at in (1, 4))
    # Where the area codes (a) and exchanges (e) of the number's own kind begin, and how many there are.
    kind = (
        f"named_struct('a', if({area} < 200, 0L, 200L), 'n_a', if({area} < 200, 200L, 800L), "
        f"'e', if({exchange} < 200, 0L, 200L), 'n_e', if({exchange} < 200, 200L, 800L))"
    )
    value = f"(({area} - v.a) * v.n_e + {exchange} - v.e) * 10000 + cast(substr({d}, 7, 4) as bigint)"
    new = permuted(value, "v.n_a * 100", "v.n_e * 100", key, "phone")
    shown = "concat(lpad(p div (v.n_e * 10000) + v.a, 3, '0'), lpad(p div 10000 % v.n_e + v.e, 3, '0'), lpad(p % 10000, 4, '0'))"
    number = f"element_at(transform(array({kind}), v -> element_at(transform(array({new}), p -> {shown}), 1)), 1)"
    skip = f"if({m} like '+1%', 2, 0)"
    return f"element_at(transform(array({number}), q -> {_relaid(m, 'q', skip)}), 1)"


def _abroad(m: str, key: str) -> str:
    """The national digits permuted; the country code (up to the first separator, else two digits) stays."""
    skip = f"length(regexp_extract({m}, '^([+][0-9]{{1,3}}(?=[^0-9])|[+][0-9]{{2}})', 1))"
    d = _digits(f"substr({m}, {skip} + 1)")
    n = f"length({d})"
    new = permuted(f"cast({d} as bigint)", _power(f"{n} div 2"), _power(f"{n} - {n} div 2"), key, "abroad")
    relaid = f"element_at(transform(array(lpad({new}, {n}, '0')), q -> {_relaid(m, 'q', skip)}), 1)"
    return f"if({n} between 6 and 17, {relaid}, {m})"


def _ip(m: str, key: str) -> str:
    value = " + ".join(f"cast(split({m}, '[.]')[{i}] as bigint) * {256 ** (3 - i)}" for i in range(4))
    shown = "concat_ws('.', p div 16777216, p div 65536 % 256, p div 256 % 256, p % 256)"
    return f"element_at(transform(array({permuted(value, '65536L', '65536L', key, 'ip')}), p -> {shown}), 1)"


def _ssn(m: str, key: str) -> str:
    """Area 001-899 without 666, group 01-99 and serial 0001-9999 permuted together; other numbers stay."""
    area, group, serial = (f"cast(split({m}, '-')[{i}] as bigint)" for i in range(3))
    value = f"(({area} - if({area} > 666, 2, 1)) * 99 + {group} - 1) * 9999 + {serial} - 1"
    new = permuted(value, "88902L", "9999L", key, "ssn")
    place = "(p div 989901)"
    shown = (
        f"concat_ws('-', lpad({place} + if({place} >= 665, 2, 1), 3, '0'), lpad(p div 9999 % 99 + 1, 2, '0'), "
        "lpad(p % 9999 + 1, 4, '0'))"
    )
    valid = f"{area} not in (0, 666) and {group} > 0 and {serial} > 0"
    return f"if({valid}, element_at(transform(array({new}), p -> {shown}), 1), {m})"


def _date(m: str, key: str) -> str:
    """Permuted within its 28-year cycle, so ages stay plausible; impossible dates and those outside 1901 to 2096 stay.

    With slashes the month comes first unless that number is above 12.  Days up
    to the 12th and later ones are permuted among themselves, so a pseudonym
    reads the same way as the date it stands for, and equal dates stay equal
    in every layout.
    """
    slashes = f"if(substr({m}, 1, 2) > '12', 'dd/MM/yyyy', 'MM/dd/yyyy')"
    layout = f"if({m} like '%-%', 'yyyy-MM-dd', if({m} like '%.%', 'dd.MM.yyyy', {slashes}))"
    day = f"cast(try_to_timestamp({m}, {layout}) as date)"
    years = "(year(d) - 1901)"
    cycle = f"({years} div 28 * 28 + 1901)"

    early = f"cast({years} % 28 * 144 + month(d) * 12 + day(d) - 13 as bigint)"
    new_early = f"make_date(cast({cycle} + p div 144 as int), cast(p % 144 div 12 + 1 as int), cast(p % 12 + 1 as int))"
    from_early = f"element_at(transform(array({permuted(early, '64L', '63L', key, 'early date')}), p -> {new_early}), 1)"

    late = f"cast({years} % 28 * 221 + {years} % 28 div 4 + dayofyear(d) - 12 * month(d) - 1 as bigint)"
    # Every fourth year is a leap year: 885 late days in four years.
    year = f"cast({cycle} + p div 885 * 4 + least(p % 885 div 221, 3) as int)"
    rest = "cast(p % 885 - least(p % 885 div 221, 3) * 221 as int)"
    month = "size(filter(sequence(1, 12), k -> dayofyear(make_date(n.y, k, 13)) - 12 * k - 1 <= n.r))"
    places = f"transform(array({permuted(late, '105L', '59L', key, 'late date')}), p -> named_struct('y', {year}, 'r', {rest}))"
    from_late = f"element_at(transform({places}, n -> date_add(make_date(n.y, 1, 1), n.r + 12 * {month})), 1)"

    moved = f"date_format(if(day(d) > 12, {from_late}, {from_early}), {layout})"
    return f"element_at(transform(array({day}), d -> if(year(d) between 1901 and 2096, {moved}, {m})), 1)"


def _email(m: str, key: str) -> str:
    """Letters and digits of the part before the @ moved within their own alphabets; layout and host stay."""
    local = f"substring_index({m}, '@', 1)"
    half = "(length(w) + 1) div 2"

    def shifted(part: str, other: str) -> str:
        at = _noise(key, "email", "concat(i, '.', j)", other)
        moved = " ".join(
            f"when substr({part}, j, 1) between '{a}' and '{z}' then "
            f"char({ord(a)} + (ascii(substr({part}, j, 1)) - {ord(a)} + {at}) % {ord(z) - ord(a) + 1})"
            for a, z in ("az", "AZ", "09")
        )
        # An empty half has no characters to move.
        return f"array_join(transform(filter(sequence(1, length({part}) + 1), j -> j <= length({part})), j -> case {moved} else substr({part}, j, 1) end), '')"

    turns = (
        f"aggregate(sequence(1, 8), named_struct('l', substr(w, 1, {half}), 'r', substr(w, {half} + 1)), (s, i) -> "
        f"if(i % 2 = 1, named_struct('l', {shifted('s.l', 's.r')}, 'r', s.r), "
        f"named_struct('l', s.l, 'r', {shifted('s.r', 's.l')})), s -> concat(s.l, s.r))"
    )
    return f"concat(element_at(transform(array({local}), w -> {turns}), 1), substr({m}, length({local}) + 1))"


def pseudonym(match: str, key: str) -> str:
    """SQL for the pseudonym of one found value; a value that fails its format's validation comes back unchanged."""
    makers = {"email": _email, "ip": _ip, "date": _date, "ssn": _ssn, "phone": _phone, "abroad": _abroad, "card": _card}
    return "case " + " ".join(
        f"when {match} rlike {_text(f'^(?:{PATTERNS[kind]})$')} then {make(match, key)}" for kind, make in makers.items()
    ) + f" else {match} end"


def pseudonymise(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the personal data in `text`; every other column and every row stays.

    Column names are compared as the session compares them.  `count` names an
    extra column with the number of values replaced; it must be new.  The key
    never appears in the query's plan.  A null
    text stays null (count 0), an empty one stays empty.  Texts of any length
    are treated whole.  Repeated rows get equal results.
    """
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    target = [c for c in df.columns if c == text or not exact and c.lower() == text.lower()]
    if len(target) != 1:
        raise ValueError(f"the table needs one column {text}")
    if count is not None and count.lower() in {c.lower() for c in df.columns}:
        raise ValueError(f"the table already has a column {count}")
    found, made, secret = fresh(df, "found", "made", "secret")
    source = quoted(text)
    hits = F.expr(f"regexp_extract_all({source}, {_text(ANY)}, 0)")
    changed = F.expr(f"transform({found}, m -> {pseudonym('m', secret)})")
    whole = F.expr(
        f"if(size({found}) > 0, array_join(zip_with(split({source}, {_text(ANY)}, -1), {made}, "
        f"(p, h) -> concat(p, coalesce(h, ''))), ''), {source})"
    )
    replaced: Column = F.expr(f"coalesce(size(filter(zip_with({found}, {made}, (a, b) -> a <> b), x -> x)), 0)")
    # As a value of a one-row table, the key stays out of plans and so out of event logs.
    held = df.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    out = df.withColumn(secret, held).withColumn(found, hits).withColumn(made, changed)
    columns = [whole.alias(c) if c == target[0] else F.col(quoted(c)) for c in df.columns]
    return out.select(*columns, *([F.greatest(replaced, F.lit(0)).alias(count)] if count else []))
