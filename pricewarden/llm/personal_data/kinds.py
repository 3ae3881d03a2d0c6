"""PII entity types, with their candidate patterns and the evidence used to label them.

Patterns use Java regex syntax. Possessive quantifiers and lookbehinds keep matching linear and
avoid recursion on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

from pricewarden.llm.personal_data import gazetteers

Test = Callable[[Column], Column]

# Cheap prefilters: an entity type's full pattern can match only if its trigger does.
ANY_TEXT, AT_SIGN, DIGIT = "", "@", "[0-9]"
_OPEN = r"(?<![\p{L}0-9])"
_CLOSE = r"(?![\p{L}0-9])"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_SALUTATIONS = "Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora"
_NON_GIVEN_NAME_PATTERN = "|".join([*_SALUTATIONS.split(), *gazetteers.FUNCTION_WORDS])
_NON_NAME_WORDS = [*gazetteers.NON_PERSON_WORDS, *gazetteers.FUNCTION_WORDS]


class EntityKind(NamedTuple):
    """A PII entity type whose candidates are the leftmost non-overlapping matches of ``pattern``.

    If ``rule`` is set, it alone classifies the candidates. Otherwise, the remaining fields configure
    the labeling functions: a ``strict`` pattern, a ``checksum``, gazetteer patterns for positive
    (``known``) and negative (``foreign``) evidence, and cue words before and after the candidate.
    """

    name: str
    trigger: str
    pattern: str
    rule: Test | None = None
    strict: str | None = None
    checksum: Test | None = None
    known: str | None = None
    foreign: str | None = None
    cues_before: Sequence[str] = ()
    cues_after: Sequence[str] = ()


def any_word_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches any of ``words`` as a whole word."""
    return f"(?iu){_OPEN}(?:{'|'.join(words)}){_CLOSE}"


def _any_prefix_pattern(prefixes: Sequence[str]) -> str:
    return rf"^\(?(?:{'|'.join(prefixes)})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(16, 19) & _passes_luhn(value)


RULE_BASED_KINDS = (
    EntityKind(
        "email",
        AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        rule=lambda value: value.isNotNull(),
    ),
    EntityKind(
        "ip",
        DIGIT,
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        rule=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    EntityKind("card", DIGIT, "[0-9](?:[ -]?[0-9])++", rule=_is_card_number),
    EntityKind(
        "phone",
        DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        rule=lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)

MODEL_BASED_KINDS = (
    EntityKind(
        "account",
        DIGIT,
        r"[0-9](?<![\p{L}0-9.].)(?:[0-9]{11,18}|[0-9]{3}(?:[ -][0-9]{4,6}){2,3})"
        + _CLOSE,
        strict="^(?:[0-9][ -]?){15,16}$",
        checksum=_passes_luhn,
        known=_any_prefix_pattern(gazetteers.CARD_PREFIXES),
        cues_before="account amex card carte compte cuenta karte konto tarjeta visa".split(),
    ),
    EntityKind(
        "iban",
        DIGIT,
        r"[A-Z](?<![\p{L}0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
        + _CLOSE,
        checksum=_passes_mod_97,
        known=_any_prefix_pattern(gazetteers.IBAN_COUNTRIES),
        cues_before="account compte cuenta iban konto transfer".split(),
    ),
    EntityKind(
        "local_phone",
        DIGIT,
        r"[(0-9](?<![\p{L}0-9.-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{4}" + _CLOSE,
        strict=r"^(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}$",
        known=r"^\(?0[1-9]",
        foreign=_any_prefix_pattern(gazetteers.TOLL_FREE_PREFIXES),
        cues_before="call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    ),
    EntityKind(
        "national_id",
        DIGIT,
        r"[0-9](?<![\p{L}0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}" + _CLOSE,
        strict="^(?!000|666|9)...-(?!00)..-(?!0000)",
        cues_before="security ssn taxpayer".split(),
    ),
    EntityKind(
        "secret",
        DIGIT,
        r"[\w-](?<![\w-]{2})(?=[\w-]{19})[A-Za-z_-]*+[0-9][\w-]*+",
        known=_any_prefix_pattern(gazetteers.API_KEY_PREFIXES),
        # Matches UUIDs, and strings that lack the alternating letters and digits of a random key.
        foreign="^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(?!.*[0-9][A-Za-z]++[0-9])",
        cues_before="apikey bearer key passwd password passwort secret token".split(),
    ),
    EntityKind(
        "address",
        DIGIT,
        rf"[0-9](?<![\p{{L}}0-9.,-].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}{_CLOSE}",
        known=any_word_pattern(gazetteers.STREET_TYPES),
        foreign=f"^(?!.*{any_word_pattern(gazetteers.STREET_TYPES)})",
        cues_before="address adresse deliver live lives resides ship".split(),
    ),
    EntityKind(
        "spelled_email",
        r"at[\])]",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        strict=r"[\[(]dot[\])]",
        known=any_word_pattern(gazetteers.EMAIL_DOMAIN_WORDS),
        cues_before="contact correo courriel email mail write".split(),
    ),
    EntityKind(
        "name",
        ANY_TEXT,
        rf"\p{{Lu}}(?<![\p{{L}}0-9].)\p{{Ll}}++(?= \p{{Lu}})(?<!{_NON_GIVEN_NAME_PATTERN})"
        rf"(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}{_CLOSE}",
        known=any_word_pattern(gazetteers.GIVEN_NAMES),
        # Matches a repeated word, or a word that indicates a title or a non-person entity.
        foreign=rf"^(\p{{L}}++) \1{_CLOSE}|{any_word_pattern(_NON_NAME_WORDS)}",
        cues_before=[*_SALUTATIONS.split(), *gazetteers.PERSON_CUES],
        cues_after=gazetteers.PERSON_VERBS,
    ),
)

ENTITY_KINDS = RULE_BASED_KINDS + MODEL_BASED_KINDS
