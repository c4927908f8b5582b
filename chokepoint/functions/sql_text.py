"""DuckDB equivalents of this package's column expressions, for the SQL queries that accompany the jobs."""

from chokepoint.settings import AS_OF

TODAY = f"DATE '{AS_OF}'"

# Maps each date pattern to its regex and strptime format.
_DATE_PATTERNS = {
    "d/M/yyyy": (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    "dd/MM/yyyy": (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
    "d/M/yyyy H:m:s": (
        r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}",
        "%d/%m/%Y %H:%M:%S",
    ),
    "M/d/yyyy": (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    "yyyy-M-d": (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    "yyyy-MM-dd": (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    "yyyy-M-d H:m:s": (
        r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}",
        "%Y-%m-%d %H:%M:%S",
    ),
    "yyyy-M": (r"\d{4}-\d{1,2}", "%Y-%m"),
    "yyyyMM": (r"\d{6}", "%Y%m"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
}


def day(text: str, *patterns: str) -> str:
    """Return SQL that parses a date using the first pattern that succeeds on the entire string."""
    candidates = []
    for pattern in patterns:
        regex, date_format = _DATE_PATTERNS[pattern]
        parsed = f"try_strptime({text}, '{date_format}')::DATE"
        candidates.append(
            f"CASE WHEN regexp_full_match({text}, '{regex}') AND year({parsed}) > 0 THEN {parsed} END"
        )
    return f"coalesce({', '.join(candidates)})"


def parse_double(text: str) -> str:
    """Return SQL that parses a finite double, yielding null if invalid."""
    matches_format = (
        rf"regexp_full_match({text}, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"(CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END)"


def parse_grouped_double(text: str) -> str:
    """Return SQL that parses a double with optional comma thousands separators."""
    return parse_double(f"replace({text}, ',', '')")


def parse_bigint(text: str) -> str:
    """Return SQL that parses a bigint, yielding null if invalid."""
    return rf"(CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast(trim({text}) AS BIGINT) END)"


def title_case(slug: str) -> str:
    """Return SQL that converts a slug to title case, replacing hyphens with spaces."""
    words = f"string_split(replace({slug}, '-', ' '), ' ')"
    return (
        f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ' ')"
    )


def lookup_label(map_name: str, code: str) -> str:
    """Return SQL that looks up a code's label under `map_name` in the `code_maps` table."""
    entries = f"SELECT entry_id, code AS map_code, label FROM code_maps WHERE map_name = '{map_name}'"
    return f"(SELECT arg_min(entry.label, entry.entry_id) FROM ({entries}) entry WHERE map_code = {code})"


def mean(value: str, over: str = "") -> str:
    """Return SQL for a group or window mean in which identical values average to exactly that value."""
    return f"if(min({value}) {over} = max({value}) {over}, min({value}) {over}, avg({value}) {over})"
