"""PII detection rules and the weak-supervision labeling functions that vote on each candidate."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from ratehouse.llm.spans import Rule, Span

CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# Gazetteers: common given names and surnames, and words in addresses, mail hosts and institutions.
GIVEN_NAMES = """ahmed alice ali ana andrea anna antonio barbara bob carlos carmen charles chen
    claire daniel david elena elizabeth emily emma fatima francisco george hans isabel james jan
    jane javier jean jennifer john jose josé joseph juan julia karen klaus laura linda lucas luis
    manuel maria maría marie mark mary michael michel mohammed nicolas olivia patricia paul peter
    pierre priya richard robert sarah sofia sophie stefan susan thomas ursula wei william""".split()
SURNAMES = (
    """anderson becker bernard brown davis doe dubois durand fernandez fernández fischer
    garcia garcía gonzalez gonzález hernandez jackson johnson jones khan kim kumar lee li lopez
    lópez martin martinez martínez meyer miller moore moreau müller nguyen patel perez pérez petit
    rodriguez rodríguez rossi sanchez sánchez schmidt schneider silva singh smith taylor thompson
    wagner wang weber williams wilson zhang""".split()
)
STREET_WORDS = """street st avenue ave road rd lane drive boulevard blvd court way place
    straße strasse weg platz rue calle avenida""".split()
MAIL_HOSTS = (
    "gmail yahoo hotmail outlook icloud proton gmx mail example com org net edu".split()
)
INSTITUTION_WORDS = (
    """agency airport association bank city college commons company corporation
    foundation general hospital inc institute license licence ltd museum public school software
    states the university""".split()
)
TITLES = "mr mrs ms dr prof herr frau mme sr sra".split()


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn_check(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _digits(text)) <= 19 and passes_luhn_check(digits)


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    if not re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# Matches are always treated as PII. The lookbehinds are only an optimisation: they avoid
# retrying the match at every character of a long run.
HIGH_CONFIDENCE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]+\.[0-9]",
        lambda m: _is_ip(m[0]),
    ),
    Rule(
        "card", r"[0-9](?:[ -]?[0-9])++", r"([0-9][ -]?){14}", lambda m: _is_card(m[0])
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m: 10 <= len(_digits(m[0])) <= 15,
    ),
)

_TITLE = rf"(?:{'|'.join(title.capitalize() for title in TITLES)})\.? "
_NAME = r"\p{Lu}\p{Ll}{1,30}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# High-recall patterns. Matches are treated as PII only if the classifier accepts them.
AMBIGUOUS_RULES = (
    Rule(
        "mailbox",
        rf"\b[\w.+-]{{1,64}}(?:{_AT}[\w-]+(?:(?:{_DOT}|\.)\w+)+| at [\w-]+(?:{_DOT}\w+)+)",
        rf"{_AT}| at [^ ]+{_DOT}",
    ),
    Rule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        "[A-Z][0-9]{2}",
    ),
    Rule("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", "-[0-9]{2}-[0-9]{4}"),
    Rule(
        "telephone",
        r"(?<![\w.-]|[0-9] )(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"(?![\w-]|[ .][0-9])",
        "[0-9]{3}[ .-]?[0-9]{3}",
    ),
    Rule(
        "birthdate",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "[0-9][./-][0-9]{1,2}[./-][0-9]",
    ),
    Rule("address", rf"\b[0-9]{{1,5}}(?: {_NAME}){{2,4}}\b", r"[0-9] \p{Lu}"),
    Rule(
        "name",
        rf"\b(?=\p{{Lu}})(?!{_TITLE})(?:{_NAME}(?: {_NAME}){{1,2}}|(?<=\b{_TITLE}){_NAME})\b",
        rf"(\p{{Lu}}\p{{Ll}}+ |{_TITLE})\p{{Lu}}\p{{Ll}}",
    ),
)


class Candidate(NamedTuple):
    """A candidate PII span: its text, its words and its context words. All words are lowercased."""

    text: str
    words: list[str]
    before: list[str]
    after: list[str]

    @classmethod
    def at(cls, document: str, span: Span) -> Candidate:
        """Build a candidate from ``span`` and its surrounding context in ``document``."""

        def tokenize(start: int, end: int) -> list[str]:
            return re.findall(r"[^\W\d_]+", document[max(start, 0) : end].lower())

        return cls(
            document[span.start : span.end],
            tokenize(span.start, span.end),
            tokenize(span.start - CONTEXT_CHARACTERS, span.start)[-CONTEXT_WORDS:],
            tokenize(span.end, span.end + CONTEXT_CHARACTERS)[:CONTEXT_WORDS],
        )


class Labeler(NamedTuple):
    """A labeling function that votes PII or non-PII on candidates of ``kinds``, or abstains."""

    name: str
    says_personal: bool
    kinds: tuple[str, ...]
    fires: Callable[[Candidate], bool]


def _matches_pattern(pattern: str) -> Callable[[Candidate], bool]:
    compiled = re.compile(pattern)
    return lambda candidate: compiled.fullmatch(candidate.text) is not None


def _in_gazetteer(
    gazetteer: list[str], word_slice: slice = slice(None)
) -> Callable[[Candidate], bool]:
    entries = frozenset(gazetteer)
    return lambda candidate: not entries.isdisjoint(candidate.words[word_slice])


def _preceded_by(cues: str, within: int = CONTEXT_WORDS) -> Callable[[Candidate], bool]:
    cue_words = frozenset(cues.split())
    return lambda candidate: not cue_words.isdisjoint(candidate.before[-within:])


def _followed_by(cues: str) -> Callable[[Candidate], bool]:
    cue_words = frozenset(cues.split())
    return lambda candidate: not cue_words.isdisjoint(candidate.after[:1])


_MAIL = ("email", "mailbox")
_PHONE = ("phone", "telephone")
_ACCOUNT = ("card", "iban", "ssn")
_NUMBER = ("ip", "birthdate", "address", *_PHONE, *_ACCOUNT)
_PERSON = ("name",)

PATTERN_LABELERS = (
    Labeler("mail_format", True, _MAIL, _matches_pattern(r"[^@]+(@|[\[(]at[\])]).+")),
    Labeler(
        "ip_format",
        True,
        ("ip",),
        _matches_pattern(r"([1-9][0-9]{0,2}\.)([0-9]{1,3}\.?){3}"),
    ),
    Labeler(
        "phone_format",
        True,
        _PHONE,
        _matches_pattern(r"\+.+|\(\d+\).+|\d{3}([.-])\d{3}\1\d{4}"),
    ),
    Labeler(
        "ssn_format",
        True,
        ("ssn",),
        _matches_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
    ),
    Labeler(
        "checksum",
        True,
        _ACCOUNT,
        lambda candidate: _is_card(candidate.text) or _is_iban(candidate.text),
    ),
    Labeler(
        "placeholder",
        False,
        _NUMBER,
        lambda candidate: len(set(_digits(candidate.text))) == 1,
    ),
    Labeler(
        "stutter",
        False,
        _PERSON,
        lambda candidate: len(set(candidate.words)) < len(candidate.words),
    ),
)
GAZETTEER_LABELERS = (
    Labeler("given_name", True, _PERSON, _in_gazetteer(GIVEN_NAMES, slice(-1))),
    Labeler("surname", True, _PERSON, _in_gazetteer(SURNAMES, slice(-1, None))),
    Labeler("street_word", True, ("address",), _in_gazetteer(STREET_WORDS)),
    Labeler("mail_host", True, _MAIL, _in_gazetteer(MAIL_HOSTS, slice(1, None))),
    Labeler(
        "institution", False, ("name", "address"), _in_gazetteer(INSTITUTION_WORDS)
    ),
)
CONTEXT_LABELERS = (
    Labeler("title", True, _PERSON, _preceded_by(" ".join(TITLES), within=1)),
    Labeler(
        "introduction",
        True,
        _PERSON,
        _preceded_by("name dear contact signed regards patient"),
    ),
    Labeler(
        "speech", True, _PERSON, _followed_by("said says wrote lives works sagte dijo")
    ),
    Labeler(
        "mail_cue",
        True,
        _MAIL,
        _preceded_by("mail email write contact reach correo courriel"),
    ),
    Labeler(
        "phone_cue",
        True,
        _PHONE,
        _preceded_by("call phone tel mobile fax telefon teléfono"),
    ),
    Labeler(
        "account_cue",
        True,
        _ACCOUNT,
        _preceded_by("card visa iban account konto ssn security"),
    ),
    Labeler(
        "host_cue", True, ("ip",), _preceded_by("ip address host client login from")
    ),
    Labeler(
        "birth_cue",
        True,
        ("birthdate",),
        _preceded_by("born birth birthday dob geboren nacido"),
    ),
    Labeler(
        "home_cue",
        True,
        ("address",),
        _preceded_by("lives live address ship resides wohnt"),
    ),
    Labeler(
        "catalogue",
        False,
        _NUMBER,
        _preceded_by("version order invoice isbn serial sku build"),
    ),
    Labeler(
        "quantity",
        False,
        _NUMBER,
        _followed_by("bytes dollars euros items km rows units"),
    ),
)
LABELERS = (*PATTERN_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
