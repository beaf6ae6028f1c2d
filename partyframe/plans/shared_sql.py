"""SQL fragments shared by the DuckDB reference queries."""


def all_finite(vector: str) -> str:
    """Build a predicate that checks that a list is non-null and contains only finite numbers."""
    return f"len(list_filter({vector}, lambda x: isfinite(x))) = len({vector})"


def elements(vector: str, alias: str) -> str:
    """Build SELECT expressions that unnest a list into one row per element, with a zero-based ``pos``."""
    return f"(generate_subscripts({vector}, 1) - 1)::INT AS pos, unnest({vector}) AS {alias}"


def dot(left: str, right: str) -> str:
    """Build a dot product expression. DuckDB's built-in fails on null elements, even in filtered-out rows."""
    return f"list_sum(list_transform({left}, lambda factor, i: factor * ({right})[i]))"


def initial_weights(dim: str) -> str:
    """Build an expression for a model's stored initial weights, defaulting to ``dim`` zeros."""
    return (
        f"coalesce(initial_weights, list_transform(range({dim}), lambda i: 0::DOUBLE))"
    )


WARM_START_WEIGHTS = "[1, 2, 3, 4, 5]::DOUBLE[]"
FINITE_SAMPLES = f"SELECT * FROM party_samples WHERE party_id IS NOT NULL AND {all_finite('features')}"
VALID_SAMPLES = f"{FINITE_SAMPLES} AND len(features) = 5"
