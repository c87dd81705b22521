"""Text rules shared by the jobs, written as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Database names that every instance carries and that copy, shrink and placement jobs skip.
SYSTEM_DATABASES = ("master", "model", "msdb", "tempdb")


def host_of(server_name: Column | str) -> Column:
    """Monitoring host name of an instance: the connection name trimmed, each backslash a space."""
    col = F.col(server_name) if isinstance(server_name, str) else server_name
    return F.translate(F.trim(col), "\\", " ")


def wildcard_regex(pattern: str) -> str:
    """Anchored, case-insensitive Java regex for a shell wildcard.

    ``*`` is any run of characters, ``?`` one character and ``[...]`` a character class; every
    other character, the backslash included, is literal.
    """
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 2)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end].replace("\\", "\\\\")
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?is)^" + "".join(out) + "$"


def like_any(col: Column, patterns: list[str] | tuple[str, ...]) -> Column:
    """True when the text matches at least one wildcard, ignoring case; false for an empty list."""
    if not patterns:
        return F.lit(False)
    cond = None
    for p in patterns:
        c = col.rlike(wildcard_regex(p))
        cond = c if cond is None else (cond | c)
    return cond


def wildcard_match(name: str, pattern: str) -> bool:
    """The same wildcard rule applied to a configuration value on the driver."""
    return re.match(wildcard_regex(pattern).replace("(?is)", ""), name, flags=re.I | re.S) is not None


def bracket(col: Column) -> Column:
    """A name as a bracket-quoted identifier: ``[x]`` with every ``]`` doubled."""
    return F.concat(F.lit("["), F.replace(col, F.lit("]"), F.lit("]]")), F.lit("]"))


def quote_text(col: Column) -> Column:
    """Text to place inside single quotes: every ``'`` doubled."""
    return F.replace(col, F.lit("'"), F.lit("''"))


def with_final_backslash(col: Column) -> Column:
    """A volume or folder name ending in exactly the backslash it should have."""
    return F.when(col.endswith("\\"), col).otherwise(F.concat(col, F.lit("\\")))


def folder_of(path: Column) -> Column:
    """The folder part of a Windows path, up to and including the last backslash."""
    return F.regexp_extract(path, r"^(.*\\)", 1)


def normalized_server_name(col: Column) -> Column:
    """Connection name trimmed and without a trailing ``,port``."""
    return F.regexp_replace(F.trim(col), r",\s*\d*\s*$", "")
