"""PII detection within a single text: contact details, account numbers and person names."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

FEMALE, MALE = "female", "male"

# Common given names that are not also ordinary words, by gender and script.
GIVEN_NAMES = {
    (
        FEMALE,
        "LATIN",
    ): """Alice Ana Anna Anne Barbara Camille Carmen Catherine Chloé Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie
        Mary Monika Olivia Patricia Petra Sabine Sarah Sofia Sophie Susan""".split(),
    (
        MALE,
        "LATIN",
    ): """Ahmed Andreas Andrew Antoine Antonio Carlos Charles Daniel David Diego François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Mohammed
        Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        FEMALE,
        "CYRILLIC",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        MALE,
        "CYRILLIC",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (FEMALE, "GREEK"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        MALE,
        "GREEK",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
NAME_TO_GROUP = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(
        "Mrs. Mrs Ms. Ms Frau Mme Madame Sra. Señora госпожа κυρία".split(), FEMALE
    ),
    **dict.fromkeys(
        "Mr. Mr Herrn Herr Monsieur Sr. Señor господин κύριος".split(), MALE
    ),
    **dict.fromkeys("Dr. Prof.".split(), None),
}
# Name particles. Like initials, these are not replaced.
PARTICLES = "al bin da de del della den der di dos du la le ten van von zu".split()

_CAPITALS = "".join(letter for letter in map(chr, range(0x590)) if letter.isupper())
_NAME_WORD_PATTERN = rf"(?:Ma?c|D[eiu]|L[ae])?[{_CAPITALS}][^\W\d_{_CAPITALS}]+"
_NAME_SEPARATOR_PATTERN = (
    rf"(?: (?:{'|'.join(PARTICLES)}|[{_CAPITALS}]\.)){{0,3}}[ -](?:[ODd]['’])?"
)
_NAME_PREFIX_PATTERN = "|".join(
    map(
        re.escape,
        [*TITLES, *(name for names in GIVEN_NAMES.values() for name in names)],
    )
)
NAME_WORD_RE = re.compile(rf"\b{_NAME_WORD_PATTERN}\b")
PERSON_RE = re.compile(
    rf"({_NAME_PREFIX_PATTERN})(?: (?:Dr|Prof)\.){{0,2}}((?:{_NAME_SEPARATOR_PATTERN}{_NAME_WORD_PATTERN}\b){{1,3}})"
)
EMAIL_RE = re.compile(r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]++\.)+[^\W\d_]{2,})")
NUMBER_RE = re.compile(
    r"""(?=[0-9A-Fa-f+(]|[A-Z]{2}\d)(?<![\w+])(?<!\d[.-])(?:
        (?P<iban>[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?:\ [A-Z\d]{4}){2,7}(?:\ \d[A-Z\d]{0,2})?))
      | (?P<ipv4>(?:\d{1,3}\.){3}\d{1,3})
      | (?P<ipv6>[\dA-Fa-f]{4}(?:::?[\dA-Fa-f]{1,4}){2,7})
      | (?P<card>\d{4}(?P<gap>[\ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4} | \d{4}[\ -]\d{6}[\ -]\d{5} | \d{13,19})
      | (?P<ssn>\d{3}-\d\d-\d{4})
      | (?P<phone>(?:\+?1[\ .-]?)?(?:\(\d{3}\)\ ?|\d{3}[.-])\d{3}[\ .-]\d{4} | \+1(?:\ ?\d){10}
            | \+[2-9](?:[\ .-]?\(?\d\)?){7,13})
    )(?!\w)(?![.-]\d)""",
    re.VERBOSE | re.ASCII,
)
DIGIT_RE = re.compile("[0-9]")


class Mention(NamedTuple):
    """A PII span in code point offsets. ``kind`` and ``value`` identify the entity, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions in text order, resolving overlaps by earliest start, then longest span."""
    prev_end = 0
    for mention in sorted(
        [*_find_identifiers(text), *_find_person_names(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= prev_end:
            prev_end = mention.end
            yield mention


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << (index & 1), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _find_identifiers(text: str) -> Iterator[Mention]:
    if "@" in text:
        yield from (
            Mention(*match.span(1), "email", match[1].lower())
            for match in EMAIL_RE.finditer(text)
        )
    if DIGIT_RE.search(text):
        for match in NUMBER_RE.finditer(text):
            if value := _normalize_number(match.lastgroup, match[0]):
                yield Mention(*match.span(), match.lastgroup, value)


def _normalize_number(kind: str, raw_value: str) -> str | None:
    """Return the number in canonical form, or ``None`` if it fails validation for its kind."""
    compact = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "ipv4" | "ipv6":
            try:
                return str(ipaddress.ip_address(raw_value))
            except ValueError:
                return None
        case "card":
            # Accept 16-digit numbers even if the Luhn check fails: a mistyped number can still identify the card.
            return (
                compact
                if len(compact) == 16
                or compact[0] in "3456"
                and not luhn_remainder(compact)
                else None
            )
        case "iban":
            return compact if iban_remainder(compact) == 1 else None
        case "phone":
            return compact if raw_value[0] == "+" else f"1{compact[-10:]}"
    return compact


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names that start with a title or known given name, then yield every occurrence of their words."""
    gender_by_word = {}
    for match in PERSON_RE.finditer(text):
        prefix = match[1]
        *given_names, surname = [
            word
            for word in NAME_WORD_RE.findall(f"{prefix}{match[2]}")
            if not _is_title(word)
        ] or [prefix]
        if (
            surname != prefix
            and not text[max(0, match.start() - 1) : match.start()].isalnum()
        ):
            gender = (
                TITLES[prefix] if prefix in TITLES else NAME_TO_GROUP[prefix.lower()][0]
            )
            gender_by_word.update(dict.fromkeys(given_names, gender))
            gender_by_word.setdefault(surname, None)
    if gender_by_word:
        for match in NAME_WORD_RE.finditer(text):
            if match[0] in gender_by_word:
                yield Mention(
                    *match.span(), "name", match[0].lower(), gender_by_word[match[0]]
                )


def _is_title(word: str) -> bool:
    return word in TITLES or f"{word}." in TITLES
