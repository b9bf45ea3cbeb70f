"""DataFrame-to-DataFrame building blocks of the jobs."""
from regmatch.operators.columns import (
    MissingColumnsError,
    clean_tokens,
    derive_if_present,
    require_columns,
    select_rename,
    separator_column,
    side_by_side,
    string_columns,
    suffix_collisions,
)
from regmatch.operators.joins import anti_join, distinct_keys, key_join, positional_join, semi_join, unify_columns
from regmatch.operators.numbering import member_number
from regmatch.operators.rows import distinct_rows, first_groups, sort_rows

__all__ = [
    "MissingColumnsError",
    "anti_join",
    "clean_tokens",
    "derive_if_present",
    "distinct_keys",
    "distinct_rows",
    "first_groups",
    "key_join",
    "member_number",
    "positional_join",
    "require_columns",
    "select_rename",
    "semi_join",
    "separator_column",
    "side_by_side",
    "sort_rows",
    "string_columns",
    "suffix_collisions",
    "unify_columns",
]
