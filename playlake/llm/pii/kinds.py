"""PII entity types and the labeling functions that vote on candidate spans.

Patterns use possessive quantifiers and are anchored at the start of a character run, so they match in linear
time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    upper,
    when,
)

# Gazetteers: common given names, words that start capitalised non-name phrases, titles, email providers,
# role-based mailboxes, access key prefixes, and street suffixes.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Andreas Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma "
    "Fatima Francisco Hans James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda "
    "Luis Manuel Maria Marie Mary María Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter "
    "Philippe Pierre Richard Robert Sabine Sarah Sophie Susan Thomas Ursula William Wolfgang"
)
NAME_STOPWORDS = "And Apache Das Der Die El For General In La Las Le Les Los New North Of Public South The This United"
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo"
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
STREET_SUFFIXES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St"

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "build checksum commit doi invoice isbn issn md5 order release section serial sha1 sha256 sku version"

# Characters of context passed to the labeling functions on each side of a span.
CONTEXT_CHARS = 40

LABELERS = ("format", "filler", "gazetteer", "cue", "embedded")
TRAITS = ("long", "mixed_case", "has_separator", "after_label")

_DIGIT = "[0-9]"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NEVER_MATCH = "(?!)"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    doubled = array(*map(lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    reversed_digits = regexp_extract_all(reverse(value), lit(_DIGIT), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return length(_extract_digits(value)).between(14, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


def _regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: when(value.rlike(pattern), True)


@dataclass(frozen=True)
class EntityType:
    """Rules for finding and labeling candidate spans of one entity type.

    `pattern` extracts candidates from texts that match the cheaper `needs` prefilter. `well_formed` validates the
    format, returning null if inconclusive. Well-formed spans of a `base` type are kept regardless of the votes.
    `known` and `harmless` are positive and negative gazetteer patterns, and `cues` are preceding context words.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    well_formed: Callable[[Column], Column] = _regex_validator(_NEVER_MATCH)
    known: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    base: bool = False

    def votes(self, value: Column, before: Column, after: Column) -> Column:
        """Return one vote per labeling function in `LABELERS`: 1 for PII, -1 for non-PII, 0 to abstain."""

        def to_vote(is_pii: Column) -> Column:
            return coalesce(2 * is_pii.cast("int") - 1, lit(0))

        def preceded_by(cues: str, max_gap_words: int) -> Column:
            return before.rlike(
                rf"(?iu)(?<!\p{{L}}){_any_of(cues)}(?:\W++\p{{L}}++){{0,{max_gap_words}}}\W*+\z"
            )

        is_placeholder = value.rlike(r"(\w)\1{5}|123456|abcdef|\A(\p{L}++) \2\b")
        is_embedded = before.rlike(r"[\p{L}/]\z") | after.rlike(r"\A[\p{L}/@]")
        return array(
            to_vote(self.well_formed(value)),
            to_vote(when(is_placeholder, False)),
            to_vote(
                when(value.rlike(self.harmless), False).when(
                    value.rlike(self.known), True
                )
            ),
            to_vote(
                when(preceded_by(NON_PII_CUES, 1), False).when(
                    preceded_by(self.cues, 2), True
                )
            ),
            to_vote(when(is_embedded, False)),
        )


def traits(value: Column, before: Column) -> Column:
    """Return the binary features listed in `TRAITS`, which the classifier uses alongside the votes."""
    features = [
        length(value) >= 16,
        (lower(value) != value) & (upper(value) != value),
        value.rlike(r"[ .\-/]"),
        before.rlike(r"""[:=]\s*+["']?\z"""),
    ]
    return array(*features).cast("array<int>")


_MAIL_CUES = "contact correo courriel e-mail email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_MAIL_CUES,
        well_formed=lambda value: lit(True),
        known=rf"(?i)@{_any_of(MAIL_PROVIDERS)}\.",
        harmless=rf"(?i)\A{_any_of(ROLE_MAILBOXES)}@",
        base=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cues="address client host ip login",
        well_formed=lambda value: value.rlike(
            rf"\A{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}\z"
        ),
        harmless=r"\A(?:0|10|127|192\.168|255)\.",
        base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs=_DIGIT,
        cues="amex card carte karte mastercard tarjeta visa",
        well_formed=_is_card_number,
        known=r"\A(?:3[47]|4[0-9]|5[1-5]|60|65)(?:[ -]?[0-9]){13,14}\z",
        base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        well_formed=lambda value: length(_extract_digits(value)).between(10, 15),
        known=r"\A\+(?:1|33|34|39|44|49|52|55|61|81|86|91)[ (.-]",
        base=True,
    ),
    EntityType(
        "localphone",
        r"[(0-9](?<![\w+.].)(?:(?<=\()[0-9]{2,4}\) ?|(?<!\()[0-9]{1,3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        needs=_DIGIT,
        cues=_PHONE_CUES,
        well_formed=_regex_validator(
            r"\A(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}\z"
        ),
        harmless=r"\A\(?8(?:00|33|44|55|66|77|88)\b",
    ),
    EntityType(
        "spelledemail",
        r"(?<![\w.])[\w.]++ ?[\[( ]at[\]) ] ?[\w-]++(?: ?[\[( ]dot[\]) ] ?[\w-]++)++",
        needs=r"dot[\]) ]",
        cues=_MAIL_CUES,
        well_formed=_regex_validator(r"[\[(]at[\])]|\b(?:com|edu|net|org)\z"),
        known=rf"(?i)\b{_any_of(MAIL_PROVIDERS)}\b",
        harmless=rf"(?i)\A{_any_of(ROLE_MAILBOXES)}\b",
    ),
    EntityType(
        "account",
        r"[A-Z0-9](?<!\w.)(?:(?<=[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?|(?:[ -]?[0-9]){8,}+)",
        needs=_DIGIT,
        cues="account card compte cuenta iban konto passport ssn",
        well_formed=_regex_validator(r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"),
        known=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)[0-9]{2}",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})(?=[0-9_-]*+[A-Za-z])[\w-]{8,}+",
        needs=r"[0-9]|A[KS]IA",
        cues="apikey bearer contraseña key passwd password passwort pwd secret token",
        known=rf"\A{_any_of(KEY_PREFIXES)}.{{12}}",
    ),
    EntityType(
        "birthdate",
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])",
        needs=_DIGIT,
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    EntityType(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}+[A-Z]?(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_any_of(STREET_SUFFIXES)}\b",
        needs=_DIGIT,
        cues="address home lives resides",
        known=rf" {_any_of(STREET_SUFFIXES)}\z",
    ),
    EntityType(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_any_of(TITLES)})(?: \p{{Lu}}\p{{Ll}}++)++",
        needs="",
        cues=f"{TITLES} name",
        known=rf"\b{_any_of(GIVEN_NAMES)} ",
        harmless=rf"\A{_any_of(NAME_STOPWORDS)} ",
    ),
)
