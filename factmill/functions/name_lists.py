"""Extract lists of proper names from English text, such as "our segments are Rail and Mail"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from factmill.functions.arrays import let
from factmill.functions.text import SPACE

# In these patterns, <subject> is a placeholder for the singular stems of the list's subject nouns.
_SINGULAR_SUBJECT = r"(?i:\b(?:<subject>)y?\b)"
_PLURAL_SUBJECT = r"(?i:\b(?:<subject>)(?:ie|e)?s\b)"

# A name is a sequence of capitalised words, optionally joined by "&" or "of".
_CAPITALIZED_WORD = r"\p{Lu}[\p{L}\p{N}'\x{2019}&/-]*+"
_NAME = rf"(?:the )?{_CAPITALIZED_WORD}(?:(?: &| of)? {_CAPITALIZED_WORD})*+(?: {_SINGULAR_SUBJECT})?"
_NEXT_NAME = rf"(?:[,;]? (?:and|as well as) |[,;] ){_NAME}"

# Optional clause between the noun and its list. It may qualify the noun but not add a new subject.
_QUALIFIER = (
    r"(?:,? (?:where|which|that|in|by|for|at|as|of|we|it|now|also|[a-z]+ly|[a-z]+ed)\b"
    r"(?: [\p{L}\p{N}]+){0,7}?)??"
)
_VERB = r"are|were|namely|include[ds]?|including|comprise[ds]?|consist(?:s|ed|ing)? of"
_INTRO_PUNCTUATION = r":| ?[\x{2013}\x{2014}]| -+"
_LIST_INTRO = rf"(?i:{_QUALIFIER}(?:,? (?:{_VERB})(?: as follows| the following)?[:,]?|{_INTRO_PUNCTUATION})|,)"
_SINGLE_ITEM_INTRO = rf"(?i:\b(?:one|single|only|sole) (?:\w+ ){{0,2}}){_SINGULAR_SUBJECT}(?: is|{_INTRO_PUNCTUATION}|,)"

# Match only if the trailing text cannot continue the list, since a partial list is a wrong result.
_LIST_END = r"(?: [a-z]+s| ?[\x{2013}\x{2014}][a-z ]*)?[.!?]?\z"

# Matches "We operate in three segments: Rail, Ports and Mail." Captures the prefix and the list.
_NOUN_THEN_LIST = (
    rf"\A(.*?(?:{_PLURAL_SUBJECT}{_LIST_INTRO}|{_SINGLE_ITEM_INTRO})) ?(?i:both )?({_NAME}(?:{_NEXT_NAME})*+)"
    rf"(?={_LIST_END})"
)
# Matches "Rail and Mail are our segments" or "through its Rail and Mail segments".
_LIST_THEN_NOUN = (
    rf"\A((?:The |Our |Its )?+|.*?\b(?:the|our|its) )({_NAME}(?:{_NEXT_NAME})++)"
    rf"(?: are (?:our|its|the)(?: \S+){{0,3}}?| (?:business|operating|reportable))? {_PLURAL_SUBJECT}"
)

# Text that does not affect a list: parentheticals, quote marks and "through its subsidiaries".
_PARENTHETICAL = (
    r' ?\([^()]*\)|["\x{201c}\x{201d}]'
    r"|(?i:,? ?\b(?:through|(?:together )?with|and) (?:its|our) (?:\w+ )?subsidiaries,?)"
)
# A prefix with these words introduces items that are not top-level, no longer current, or only
# related to the subject, as in "the heads of our segments".
_OFF_TOPIC = (
    r"(?i)\b(?:subsidiar|affiliate|competitor|former|discontinued)"
    r"|\b(?:not|no longer|sold|exited)\b"
    r"|(?<!consists|consist|composed|comprised|made up|names) of (?:the|our|its|these|each)"
    rf"(?: \w+){{0,2}}? (?:{_PLURAL_SUBJECT}|{_SINGULAR_SUBJECT})"
)
# "And" is a separator after a comma, or when it is the last "and" in a list with no serial comma.
_SERIAL_SEPARATOR = r"(?i)[,;] (?:and |as well as )?| as well as "
# If "and" occurs twice with no comma in between, either occurrence could be the separator.
AMBIGUOUS_AND = r"(?i)\A(?!.*[,;] and ).* and [^,;]* and "
_LAST_AND = r"(?i)\A(?!.*[,;] and )(.*) and (?=[^,;]*\z)"


def subject_pattern(title: Column, phrases: Column) -> Column:
    """Build a regex of noun stems from the title's last word and the plurals in either input.

    A plural directly before another, as in "sales regions", is a modifier and is skipped.
    """
    plural_regex = r"[a-z]{2,}[a-rt-z]s\b"
    description = lower(concat_ws("\n", title, phrases))
    plurals = regexp_extract_all(
        description, lit(rf"\b{plural_regex}(?! {plural_regex})"), 0
    )
    nouns = array_append(plurals, regexp_extract(lower(title), r"([a-z]+)[^a-z]*\z", 1))
    stems = transform(
        nouns, lambda noun: regexp_replace(noun, r"(?:ies|y|(?<!s)s)\z", "")
    )
    return nullif(array_join(array_remove(array_distinct(stems), ""), "|"), lit(""))


def is_off_topic(prefix: Column, subject: Column) -> Column:
    """Check whether a list's prefix rules it out as the current top-level items of ``subject``."""
    pattern = replace(lit(_OFF_TOPIC), lit("<subject>"), subject)
    return regexp_like(regexp_replace(prefix, _PARENTHETICAL, ""), pattern)


def extract_listed_names(sentence: Column, subject: Column) -> Column:
    """Extract the names a sentence lists as top-level items of ``subject``, or null if none."""

    def with_subject(pattern: str) -> Column:
        return replace(lit(pattern), lit("<subject>"), subject)

    def match_list(text: Column, pattern: str) -> Column:
        prefix, names = (
            get(regexp_extract_all(text, with_subject(pattern), n), 0) for n in (1, 2)
        )
        is_rejected = is_off_topic(prefix, subject) | names.rlike(AMBIGUOUS_AND)
        return when(~is_rejected, names)

    def parse_names(text: Column) -> Column:
        names = coalesce(
            match_list(text, _NOUN_THEN_LIST), match_list(text, _LIST_THEN_NOUN)
        )
        split_names = split(regexp_replace(names, _LAST_AND, "$1, "), _SERIAL_SEPARATOR)
        affix_regex = with_subject(r"\Athe | (?:<subject>)y?\z")
        return transform(
            split_names, lambda name: regexp_replace(name, affix_regex, lit(""))
        )

    cleaned = trim(
        regexp_replace(regexp_replace(sentence, f"{SPACE}+", " "), _PARENTHETICAL, "")
    )
    return when(regexp_like(lower(sentence), subject), let(cleaned, parse_names))
