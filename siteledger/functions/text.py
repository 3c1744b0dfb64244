"""Text expressions for change values, slugs, page paths and table names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteledger.functions._cols import as_col


def scrub_value(value) -> Column:
    """Make a YAML-like stored field value readable on one line.

    In order: drop every ``---`` marker with one following space, if any;
    turn every line break into ``'; '``; drop every ``';`` pair. So
    ``"--- '5.99'\\n"`` becomes ``"'5.99 "``: the leading quote and a
    trailing space remain, as editors are used to seeing. NULL stays NULL.
    """
    c = as_col(value)
    no_marker = F.regexp_replace(c, F.lit("--- ?"), F.lit(""))
    one_line = F.replace(no_marker, F.lit("\n"), F.lit("; "))
    return F.replace(one_line, F.lit("';"), F.lit(""))


def slugify(name) -> Column:
    """URL slug of a name: each space becomes ``-``, then lower case.

    Punctuation, apostrophes, ``&`` and accents are kept, and two spaces
    give ``--``: ``'A & B Bank'`` gives ``'a-&-b-bank'``.
    """
    return F.lower(F.replace(as_col(name), F.lit(" "), F.lit("-")))


def strip_query_string(path) -> Column:
    """The path up to, not including, its first ``?``; unchanged without one."""
    return F.substring_index(as_col(path), "?", 1)


def snake_case(name) -> Column:
    """``_`` before every capital, lower case, one leading ``_`` removed.

    ``'HomeLoan'`` gives ``'home_loan'``; ``'HomeLoanABC'`` gives
    ``'home_loan_a_b_c'``.
    """
    underscored = F.regexp_replace(as_col(name), F.lit("(\\p{Lu})"), F.lit("_$1"))
    return F.regexp_replace(F.lower(underscored), F.lit("^_"), F.lit(""))


def table_name(product_type) -> Column:
    """Name of the product table of a type: its snake-case form plus ``s``."""
    return F.concat(snake_case(product_type), F.lit("s"))


def version_table_name(product_type) -> Column:
    """Name of the versions table of a type: snake case plus ``_versions``."""
    return F.concat(snake_case(product_type), F.lit("_versions"))
