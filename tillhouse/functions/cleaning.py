"""Clean raw values and cast them to Silver types. Like the quality rules, cleaners use SQL expression strings.

A value that cannot be cast becomes null instead of raising an error, so the quality rules decide
how to handle its row and one invalid field cannot fail an update.
"""

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Spanish and Portuguese accented letters and their unaccented equivalents.
ACCENTED = "áàâãçéêíñóôõúü"
UNACCENTED = "aaaaceeinooouu"


def trimmed(field: str) -> str:
    """Trim leading and trailing spaces. Tabs and non-breaking spaces are preserved."""
    return f"trim({field})"


def lower_cased(field: str) -> str:
    """Trim and convert to lowercase."""
    return f"lower({trimmed(field)})"


def title_cased(field: str) -> str:
    """Trim, then uppercase the first character of each space-separated word and lowercase the rest."""
    return f"initcap({trimmed(field)})"


def folded(field: str) -> str:
    """Lowercase and remove accents and whitespace, so that variants of the same label compare equal."""
    return rf"translate(regexp_replace(lower({field}), r'[\p{{M}}\p{{Z}}\t]', ''), '{ACCENTED}', '{UNACCENTED}')"


def iso_date(field: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return f"CASE WHEN {field} RLIKE r'{ISO_DATE}' THEN try_cast({field} AS date) END"


def identifier(field: str) -> str:
    """Cast an ID to a 64-bit integer."""
    return f"try_cast({field} AS bigint)"


def units(field: str) -> str:
    """Cast a count to a 32-bit integer."""
    return f"try_cast({field} AS int)"


def money(field: str) -> str:
    """Round an amount to cents, half away from zero, using its shortest decimal form: 1.005 becomes 1.01."""
    return f"try_cast({field} AS decimal(18,2))"


def fraction(field: str) -> str:
    """Round a rate to four decimal places, using the same rounding as `money`."""
    return f"try_cast({field} AS decimal(9,4))"
