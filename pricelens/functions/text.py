"""Text measures and tokenizers as native Column expressions.

All of them run inside whole-stage code generation (regular expressions and
higher-order array functions), with no Python in the row path.  Stop words
are a parameter: a small, bounded list passed as Python strings and inlined
as a set of literals, so filtering a token is a projection, not a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.split() and str.isspace() treat as white space:
# tab, line feed, vertical tab, form feed, carriage return, the information
# separators U+001C..U+001F, space, next line U+0085, no-break space U+00A0,
# ogham space mark U+1680, en quad..hair space U+2000..U+200A, line and
# paragraph separators U+2028 U+2029, narrow no-break space U+202F, medium
# mathematical space U+205F and ideographic space U+3000.  Zero-width spaces
# (U+200B) are not white space.
WHITE_SPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = "[" + WHITE_SPACE_CLASS + "]"
NOT_WS = "[^" + WHITE_SPACE_CLASS + "]"

# A Unicode "word" run as Python's \w sees it: letters, numbers, underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text) -> Column:
    """Remove leading and trailing white space (Unicode, as Python strip())."""
    return F.regexp_replace(_col(text), f"^{WS}+|{WS}+$", "")


def n_chars(text) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.length(_col(text)).cast("int")


def n_words(text) -> Column:
    """Count of maximal runs of non-white-space characters; NULL stays NULL."""
    t = _col(text)
    return F.when(t.isNull(), F.lit(None)).otherwise(
        F.regexp_count(t, F.lit(NOT_WS + "+"))
    ).cast("int")


def _extract_runs(text, run_pattern: str) -> Column:
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(run_pattern), 0)


def _filter_tokens(tokens: Column, stop_words, min_len: int) -> Column:
    stop = sorted(set(stop_words or ()))

    def keep(t):
        cond = F.length(t) >= F.lit(min_len)
        if stop:
            cond = cond & ~t.isin(stop)  # a hash lookup, whatever the length of the list
        return cond

    return F.filter(tokens, keep)


def tokenize(text, stop_words=None, min_len: int = 2) -> Column:
    """Model tokenizer: lower-case, every maximal run of ASCII a-z/0-9 is a
    token and any other character separates tokens; drop tokens shorter than
    ``min_len`` and stop words.  NULL, empty or blank text gives []."""
    return _filter_tokens(_extract_runs(text, "[a-z0-9]+"), stop_words, min_len)


def tokenize_keep_short(text, stop_words=None) -> Column:
    """As :func:`tokenize` but one-character tokens are kept."""
    return tokenize(text, stop_words, min_len=1)


def tokenize_fused(text, stop_words=None) -> Column:
    """Lower-case, delete every character that is neither ASCII a-z/0-9 nor
    white space (so ``12.5-oz`` becomes ``125oz``), split on white space and
    drop stop words; no length limit."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    kept = F.regexp_replace(lowered, f"[^a-z0-9{WHITE_SPACE_CLASS}]", "")
    tokens = F.regexp_extract_all(kept, F.lit("[a-z0-9]+"), 0)
    return _filter_tokens(tokens, stop_words, 1)


def tokenize_alpha(text, stop_words=None, min_len: int = 3) -> Column:
    """Profiling words: maximal runs of ASCII letters of the lower-cased text,
    at least ``min_len`` long, without stop words."""
    return _filter_tokens(_extract_runs(text, "[a-z]+"), stop_words, min_len)


def clean_text(tokens) -> Column:
    """Tokens joined by single spaces ('' for an empty list)."""
    return F.array_join(_col(tokens), " ")
