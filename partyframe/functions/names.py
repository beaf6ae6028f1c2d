"""Quote and deduplicate arbitrary column names from source data."""

from collections.abc import Iterable


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote column names so Spark treats them literally, even if they contain dots or backticks."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that are empty or collide (ignoring case) with earlier or ``taken`` names."""
    seen = {name.lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        result.append(candidate)
    return result
