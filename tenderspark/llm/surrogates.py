"""Generate keyed pseudonyms (surrogates) that preserve an entity's type, gender, script and format."""

import hmac
import random
import string
import unicodedata

from tenderspark.llm.entities import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    NAME_TO_GROUP,
    iban_remainder,
    luhn_remainder,
)

# Vowels and consonants to sample from, by script.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуыэюя", "бвгдзклмнпрстфхчш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρστφχ"),
}
# Given-name suffixes, by gender and script.
GIVEN_NAME_ENDINGS = {
    (FEMALE, "LATIN"): "a",
    (MALE, "LATIN"): "o",
    (FEMALE, "CYRILLIC"): "а",
    (MALE, "CYRILLIC"): "н",
    (FEMALE, "GREEK"): "α",
    (MALE, "GREEK"): "ος",
}
# Surname and patronymic suffixes that indicate gender.
GENDERED_ENDINGS = "овна евна ович евич ская ский ова ева ина ов ев ин ου ος ης ας ová ska ski ova".split()

# After this many collisions, a surrogate may be longer than the original. At LAST_ATTEMPT, it falls back to a tag.
FORMAT_PRESERVING_ATTEMPTS = 3
LAST_ATTEMPT = 16


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate an entity's candidate surrogate after ``attempt`` collisions. It cannot be reversed without the key."""
    rng = _keyed_random(key, kind, value, attempt)
    if attempt >= LAST_ATTEMPT:
        return f"[{kind}-{rng.getrandbits(96):024x}]"
    padding = value[0] * max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS)
    match kind:
        case "name" if value in NAME_TO_GROUP:
            return _next_listed_name(key, value)
        case "name":
            return _generate_synthetic_name(padding + value, gender, rng)
        case "email":
            local_part, domain = value.split("@")
            domain_prefix, tld = domain.rsplit(".", 1)
            return f"{_randomize_preserving_format(padding + local_part, rng)}@{_randomize_preserving_format(domain_prefix, _keyed_random(key, domain))}.{tld}"
        case "ipv4":
            octet_ranges = {1: (1, 9), 2: (10, 99), 3: (100, 223)}
            return ".".join(
                str(rng.randint(*(1, 254) if padding else octet_ranges[len(octet)]))
                for octet in value.split(".")
            )
        case "ipv6":
            return ":".join(
                "".join(rng.choices("123456789abcdef", k=len(group)))
                for group in value.split(":")
            )
        case "card":
            digits = value[0] + _randomize_preserving_format(value[1:-1], rng)
            return (
                f"{digits}{(luhn_remainder(value) - luhn_remainder(digits + '0')) % 10}"
            )
        case "iban":
            account = _randomize_preserving_format(value[4:].lower(), rng).upper()
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "phone":
            country_code = value[: 1 if value[0] in "17" else 2]
            return f"{country_code}{rng.randint(2, 9)}{_randomize_preserving_format(value[len(country_code) + 1 :], rng)}"
    return _randomize_preserving_format(value, rng)


def render(kind: str, written: str, surrogate: str) -> str:
    """Format a surrogate to match the casing and separators of the original mention, ``written``."""
    if surrogate.startswith("["):
        return surrogate
    if kind in ("card", "iban", "phone", "ssn"):
        characters = iter(surrogate[-sum(map(str.isalnum, written)) :])
        return "".join(
            next(characters) if character.isalnum() else character
            for character in written
        )
    cased_characters = [
        new.upper() if old.isupper() else new for old, new in zip(written, surrogate)
    ]
    return "".join(cased_characters) + surrogate[len(written) :]


def _keyed_random(key: bytes, *seed_parts: object) -> random.Random:
    return random.Random(hmac.digest(key, repr(seed_parts).encode(), "sha256"))


def _next_listed_name(key: bytes, name: str) -> str:
    """Return the name's successor in a keyed permutation of its list, so listed names never collide with each other."""
    names = [given_name.lower() for given_name in GIVEN_NAMES[NAME_TO_GROUP[name]]]
    _keyed_random(key, NAME_TO_GROUP[name]).shuffle(names)
    return names[(names.index(name) + 1) % len(names)]


def _generate_synthetic_name(name: str, gender: str | None, rng: random.Random) -> str:
    script = _get_unicode_script(name[0])
    original_suffix = next(
        (suffix for suffix in GENDERED_ENDINGS if name[2:].endswith(suffix)), ""
    )
    suffix = original_suffix or GIVEN_NAME_ENDINGS.get((gender, script), "")
    stem = name[: max(1, len(name) - len(suffix))]
    while (
        synthetic_name := _randomize_preserving_format(stem, rng) + suffix
    ) in NAME_TO_GROUP:
        continue
    return synthetic_name


def _randomize_preserving_format(value: str, rng: random.Random) -> str:
    """Replace each digit, vowel or consonant with a random one of the same class and script, preserving punctuation."""
    return "".join(
        rng.choice(_get_similar_characters(character)) for character in value
    )


def _get_similar_characters(character: str) -> str:
    if character in string.digits:
        return string.digits
    if not character.isalnum():
        return character
    if (script := _get_unicode_script(character)) in ALPHABETS:
        vowels, consonants = ALPHABETS[script]
        return (
            vowels
            if unicodedata.normalize("NFD", character)[0] in vowels
            else consonants
        )
    block = map(
        chr, range(ord(character) // 128 * 128, (ord(character) // 128 + 1) * 128)
    )
    category = unicodedata.category(character)
    return "".join(
        candidate
        for candidate in block
        if _get_unicode_script(candidate) == script
        and unicodedata.category(candidate) == category
    )


def _get_unicode_script(character: str) -> str:
    return unicodedata.name(character, "UNNAMED").split()[0]
