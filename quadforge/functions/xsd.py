"""XML Schema lexical checks, canonical numeric forms and typed casts.

Lexical forms are checked exactly as written: no trimming and no white-space
collapsing, because Spark's own casts trim and accept forms such as ``1d`` or
``yes`` that XML Schema rejects.

Each function takes Spark SQL expressions as text (a column name such as
``o.lex`` or any expression, lambda variables included) and returns a Column
built with a single ``F.expr`` call.  The ``*_sql`` variants return the SQL
text, so expressions nest without crossing into the JVM for every node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XSD = "http://www.w3.org/2001/XMLSchema#"

# Integer datatypes of XML Schema with their value ranges (None = unbounded).
INTEGER_RANGES = {
    XSD + "integer": (None, None),
    XSD + "long": (-9223372036854775808, 9223372036854775807),
    XSD + "int": (-2147483648, 2147483647),
    XSD + "short": (-32768, 32767),
    XSD + "byte": (-128, 127),
    XSD + "nonNegativeInteger": (0, None),
    XSD + "positiveInteger": (1, None),
    XSD + "nonPositiveInteger": (None, 0),
    XSD + "negativeInteger": (None, -1),
    XSD + "unsignedLong": (0, 18446744073709551615),
    XSD + "unsignedInt": (0, 4294967295),
    XSD + "unsignedShort": (0, 65535),
    XSD + "unsignedByte": (0, 255),
}
INTEGER_TYPES = list(INTEGER_RANGES)
DECIMAL = XSD + "decimal"
DOUBLE = XSD + "double"
FLOAT = XSD + "float"
BOOLEAN = XSD + "boolean"
DATETIME = XSD + "dateTime"

# Datatypes whose lexical space the validity check of a store covers.
CHECKED_TYPES = [
    XSD + "integer", XSD + "int", XSD + "long", XSD + "short", XSD + "byte",
    DECIMAL, FLOAT, DOUBLE, BOOLEAN, DATETIME,
]

# Lexical patterns of XML Schema 1.0.  They end in \z, as $ would also match before a final line feed.
INTEGER_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DOUBLE_RE = r"^(([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([Ee][+-]?[0-9]+)?)|-?INF|NaN)\z"
BOOLEAN_RE = r"^(true|false|1|0)\z"
DATETIME_RE = (
    r"^-?([1-9][0-9]{3,}|0[0-9]{3})-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"T(([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?|24:00:00(\.0+)?)"
    r"(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?\z"
)
# Language tags: 1-8 letters, then groups of '-' and 1-8 letters or digits.
LANG_RE = r"^[A-Za-z]{1,8}(-[A-Za-z0-9]{1,8})*\z"
# Characters not allowed in an IRI written between angle brackets.
IRI_ILLEGAL_RE = r"[\s<>\"{}|^`\\]"


def q(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"r'{text}'"


def in_list(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def fill(template: str, **parts: str) -> str:
    """Put expression texts in place of ``@name@`` markers, parenthesised."""
    for name, text in parts.items():
        template = template.replace("@" + name + "@", "(" + text + ")")
    return template


def rx_sql(lex: str, pattern: str) -> str:
    return f"coalesce(({lex}) rlike {q(pattern)}, false)"


def integer_valid_sql(dt: str, lex: str) -> str:
    """Integer form and value range of an integer-family datatype.

    Bounded types compare the value as ``decimal(38,0)`` (at most 20 digits
    after leading zeros, so it always fits); half-bounded types look only at
    the sign.
    """
    bounded = [(t, lo, hi) for t, (lo, hi) in INTEGER_RANGES.items() if lo is not None and hi is not None]
    lows = " ".join(f"WHEN {q(t)} THEN CAST('{lo}' AS decimal(38,0))" for t, lo, _ in bounded)
    highs = " ".join(f"WHEN {q(t)} THEN CAST('{hi}' AS decimal(38,0))" for t, _, hi in bounded)
    negative = f"coalesce(@lex@ rlike {q('^-0*[1-9]')}, false)"
    positive = f"coalesce(@lex@ rlike {q('^[+]?0*[1-9]')}, false)"
    template = (
        f"({rx_sql('@lex@', INTEGER_RE)} AND CASE @dt@ "
        f"WHEN {q(XSD + 'integer')} THEN true "
        f"WHEN {q(XSD + 'nonNegativeInteger')} THEN NOT {negative} "
        f"WHEN {q(XSD + 'positiveInteger')} THEN {positive} "
        f"WHEN {q(XSD + 'nonPositiveInteger')} THEN NOT {positive} "
        f"WHEN {q(XSD + 'negativeInteger')} THEN {negative} "
        f"ELSE coalesce(CASE WHEN length(regexp_replace(@lex@, {q('^[+-]?0*')}, '')) <= 20 "
        f"THEN try_cast(@lex@ AS decimal(38,0)) END "
        f"BETWEEN (CASE @dt@ {lows} END) AND (CASE @dt@ {highs} END), false) END)"
    )
    return fill(template, dt=dt, lex=lex)


def datetime_valid_sql(lex: str) -> str:
    """A valid xsd:dateTime form whose day exists in its month."""
    year = f"try_cast(regexp_extract(@lex@, {q('^(-?[0-9]+)-')}, 1) AS bigint)"
    month = f"try_cast(regexp_extract(@lex@, {q('^-?[0-9]+-([0-9]{2})-')}, 1) AS int)"
    day = f"try_cast(regexp_extract(@lex@, {q('^-?[0-9]+-[0-9]{2}-([0-9]{2})T')}, 1) AS int)"
    leap = f"(({year} % 4 = 0 AND {year} % 100 != 0) OR {year} % 400 = 0)"
    days = (f"CASE WHEN {month} = 2 THEN CASE WHEN {leap} THEN 29 ELSE 28 END "
            f"WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END")
    return fill(f"({rx_sql('@lex@', DATETIME_RE)} AND coalesce({day} <= {days}, false))", lex=lex)


def lexical_valid_sql(dt: str, lex: str) -> str:
    """True or false for integer-family and checked datatypes, else NULL."""
    template = (
        f"CASE WHEN @dt@ IN {in_list(INTEGER_TYPES)} THEN {integer_valid_sql('@dt@', '@lex@')} "
        f"WHEN @dt@ = {q(DECIMAL)} THEN {rx_sql('@lex@', DECIMAL_RE)} "
        f"WHEN @dt@ IN ({q(DOUBLE)}, {q(FLOAT)}) THEN {rx_sql('@lex@', DOUBLE_RE)} "
        f"WHEN @dt@ = {q(BOOLEAN)} THEN {rx_sql('@lex@', BOOLEAN_RE)} "
        f"WHEN @dt@ = {q(DATETIME)} THEN {datetime_valid_sql('@lex@')} END"
    )
    return fill(template, dt=dt, lex=lex)


def lexical_invalid_sql(dt: str, lex: str) -> str:
    """True when a checked datatype's form is invalid, else false."""
    return (f"(coalesce(({dt}) IN {in_list(CHECKED_TYPES)}, false) "
            f"AND NOT coalesce({lexical_valid_sql(dt, lex)}, true))")


def numeric_kind_sql(dt: str) -> str:
    """'integer', 'decimal', 'double', 'float' or NULL."""
    return fill(
        f"CASE WHEN @dt@ IN {in_list(INTEGER_TYPES)} THEN 'integer' WHEN @dt@ = {q(DECIMAL)} THEN 'decimal' "
        f"WHEN @dt@ = {q(DOUBLE)} THEN 'double' WHEN @dt@ = {q(FLOAT)} THEN 'float' END", dt=dt)


def canonical_integer_sql(lex: str) -> str:
    digits = f"regexp_replace(@lex@, {q('^[+-]?0*')}, '')"
    return fill(f"CASE WHEN {digits} = '' THEN '0' "
                f"ELSE concat(CASE WHEN startswith(@lex@, '-') THEN '-' ELSE '' END, {digits}) END", lex=lex)


def canonical_decimal_sql(lex: str) -> str:
    whole = f"regexp_replace(regexp_extract(@lex@, {q('^[+-]?([0-9]*)')}, 1), {q('^0+')}, '')"
    frac = f"regexp_replace(regexp_extract(@lex@, {q('[.]([0-9]*)$')}, 1), {q('0+$')}, '')"
    return fill(
        f"CASE WHEN {whole} = '' AND {frac} = '' THEN '0.0' "
        f"ELSE concat(CASE WHEN startswith(@lex@, '-') THEN '-' ELSE '' END, "
        f"CASE WHEN {whole} = '' THEN '0' ELSE {whole} END, '.', "
        f"CASE WHEN {frac} = '' THEN '0' ELSE {frac} END) END", lex=lex)


def canonical_double_sql(lex: str) -> str:
    """One nonzero digit before the point, at least one after, then E and the exponent.

    The parts of the number are bound to names, so each is taken from the text once.
    """
    whole = f"regexp_extract(@lex@, {q('^[+-]?([0-9]*)')}, 1)"
    frac = f"regexp_extract(@lex@, {q('^[+-]?[0-9]*[.]([0-9]*)')}, 1)"
    exponent = f"coalesce(try_cast(regexp_extract(@lex@, {q('[Ee]([+-]?[0-9]+)$')}, 1) AS decimal(38,0)), 0)"
    parts = f"array(named_struct('digits', concat({whole}, {frac}), 'point', length({whole}) + {exponent}))"
    # Without leading zeros, the first digit stands ``last + length(digits)`` places before the point.
    digits = (f"transform({parts}, part_ -> named_struct('digits', trim(LEADING '0' FROM part_.digits), "
              "'last', part_.point - 1 - length(part_.digits)))")
    rest = "trim(TRAILING '0' FROM substr(number_.digits, 2))"
    text = (f"CASE WHEN number_.digits = '' THEN '0.0E0' ELSE concat(CASE WHEN startswith(@lex@, '-') THEN '-' ELSE '' END, "
            f"substr(number_.digits, 1, 1), '.', CASE WHEN {rest} = '' THEN '0' ELSE {rest} END, "
            "'E', CAST(number_.last + length(number_.digits) AS string)) END")
    return fill(f"CASE WHEN @lex@ IN ('NaN', 'INF', '-INF') THEN @lex@ ELSE transform({digits}, number_ -> {text})[0] END", lex=lex)


def canonical_numeric_sql(dt: str, lex: str) -> str:
    """Canonical form of a valid integer-family, decimal or double literal; else the text unchanged."""
    valid = f"coalesce({lexical_valid_sql('@dt@', '@lex@')}, false)"
    return fill(
        f"CASE WHEN {valid} AND @dt@ IN {in_list(INTEGER_TYPES)} THEN {canonical_integer_sql('@lex@')} "
        f"WHEN {valid} AND @dt@ = {q(DECIMAL)} THEN {canonical_decimal_sql('@lex@')} "
        f"WHEN {valid} AND @dt@ = {q(DOUBLE)} THEN {canonical_double_sql('@lex@')} ELSE @lex@ END",
        dt=dt, lex=lex)


def double_value_sql(lex: str) -> str:
    """Double of a valid xsd:double or xsd:float form, special values included."""
    return fill(
        "CASE WHEN @lex@ = 'INF' THEN double('Infinity') WHEN @lex@ = '-INF' THEN double('-Infinity') "
        f"WHEN @lex@ = 'NaN' THEN double('NaN') WHEN {rx_sql('@lex@', DOUBLE_RE)} THEN try_cast(@lex@ AS double) END",
        lex=lex)


def datetime_to_timestamp_sql(lex: str) -> str:
    """Instant of a valid xsd:dateTime; a form without offset is read as UTC, and hour 24 is the next midnight."""
    start = "replace(@lex@, 'T24:', 'T00:')"
    return fill(
        f"CASE WHEN {datetime_valid_sql('@lex@')} THEN try_cast(CASE WHEN "
        f"{rx_sql('@lex@', '(Z|[+-][0-9]{2}:[0-9]{2})$')} THEN {start} ELSE concat({start}, 'Z') END AS timestamp) "
        "+ CASE WHEN contains(@lex@, 'T24:') THEN INTERVAL '24' HOUR ELSE INTERVAL '0' HOUR END END",
        lex=lex)


def boolean_value_sql(lex: str) -> str:
    return fill("CASE WHEN @lex@ IN ('true', '1') THEN true WHEN @lex@ IN ('false', '0') THEN false END", lex=lex)


def numeric_value_sql(dt: str, lex: str) -> str:
    """Value as a double of a valid integer-family, decimal, float or double literal."""
    valid = f"coalesce({lexical_valid_sql('@dt@', '@lex@')}, false)"
    return fill(
        f"CASE WHEN {valid} AND @dt@ IN ({q(DOUBLE)}, {q(FLOAT)}) THEN {double_value_sql('@lex@')} "
        f"WHEN {valid} AND {numeric_kind_sql('@dt@')} IS NOT NULL THEN try_cast(@lex@ AS double) END",
        dt=dt, lex=lex)


def lexical_valid(dt: str, lex: str) -> Column:
    return F.expr(lexical_valid_sql(dt, lex))


def lexical_invalid(dt: str, lex: str) -> Column:
    return F.expr(lexical_invalid_sql(dt, lex))


def datetime_valid(lex: str) -> Column:
    return F.expr(datetime_valid_sql(lex))


def canonical_numeric_lex(dt: str, lex: str) -> Column:
    return F.expr(canonical_numeric_sql(dt, lex))


def canonical_double(lex: str) -> Column:
    return F.expr(canonical_double_sql(lex))


def canonical_decimal(lex: str) -> Column:
    return F.expr(canonical_decimal_sql(lex))


def double_value(lex: str) -> Column:
    return F.expr(double_value_sql(lex))


def numeric_value(dt: str, lex: str) -> Column:
    return F.expr(numeric_value_sql(dt, lex))


def numeric_kind(dt: str) -> Column:
    return F.expr(numeric_kind_sql(dt))


def value_order_sql(term: str) -> str:
    """Sort key of a term: unbound, blank nodes, IRIs, literals.

    Valid numbers come first among the literals, by value, with NaN last; then booleans, dateTimes by
    instant, and all others.  Equal values are told apart by text, datatype and language tag.
    """
    dt, lex = f"{term}.datatype", f"{term}.lex"
    literal, valid = f"{term}.kind = 'literal'", f"coalesce({lexical_valid_sql(dt, lex)}, false)"
    number = f"CASE WHEN {literal} THEN {numeric_value_sql(dt, lex)} + 0.0D END"
    truth = f"CASE WHEN {literal} AND {dt} = {q(BOOLEAN)} THEN {boolean_value_sql(lex)} END"
    instant = f"CASE WHEN {literal} AND {dt} = {q(DATETIME)} THEN {datetime_to_timestamp_sql(lex)} END"
    numeric = f"{dt} IN {in_list([*INTEGER_TYPES, DECIMAL, FLOAT, DOUBLE])}"
    return (
        f"named_struct('kind', CASE {term}.kind WHEN 'bnode' THEN 1 WHEN 'iri' THEN 2 WHEN 'literal' THEN 3 ELSE 0 END, "
        f"'family', CASE WHEN NOT ({literal}) OR {term} IS NULL THEN 0 WHEN {valid} AND {numeric} THEN 1 "
        f"WHEN {valid} AND {dt} = {q(BOOLEAN)} THEN 2 WHEN {valid} AND {dt} = {q(DATETIME)} THEN 3 ELSE 4 END, "
        f"'number', {number}, 'truth', {truth}, 'instant', {instant}, "
        f"'lex', {lex}, 'datatype', {dt}, 'lang', {term}.lang)")
