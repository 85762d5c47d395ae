"""DuckDB forms of the money and date rules, used by the reference SQL of the jobs."""

# Money text to DECIMAL(20,2): optional euro sign, digits, optional fraction,
# optional upper-case K or M, nothing else.
MONEY_SQL = (
    "(CASE WHEN regexp_full_match({c}, '€?[0-9]+([.][0-9]+)?[KM]?') THEN "
    "TRY_CAST(regexp_extract({c}, '[0-9]+([.][0-9]+)?', 0) || "
    "(CASE WHEN suffix({c}, 'K') THEN 'E3' WHEN suffix({c}, 'M') THEN 'E6' ELSE '' END) AS DECIMAL(20,2)) END)"
)

# Joined text to DATE: ISO yyyy-mm-dd, else `Mar 31, 2014`; impossible days are null.
JOINED_SQL = (
    "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({c}, '[A-Z][a-z]{{2}} [0-9]{{1,2}}, [0-9]{{4}}') THEN TRY_CAST(try_strptime({c}, '%b %d, %Y') AS DATE) END)"
)


def money(c: str) -> str:
    return MONEY_SQL.format(c=c)


def joined(c: str) -> str:
    return JOINED_SQL.format(c=c)
