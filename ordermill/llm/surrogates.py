"""Spark SQL expressions for keyed surrogates that preserve an entity's type, script and format.

An entity is identified by its normalised value: lower-cased, with separators removed from numbers that
can be grouped in several ways. A surrogate is generated for that value, then formatted to match each mention.
"""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.llm.pii_entities import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    KEY_PREFIX,
    SCRIPTS,
)

_GROUPED_KINDS = ("phone", "card", "iban", "national_id")
_SEPARATOR = r"[^\p{L}\p{N}]"
# A format is considered exhausted after this many collisions; further attempts progressively relax it.
_ATTEMPTS_PER_FORMAT = 6


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Return the normalised value shared by all mentions of an entity."""
    return F.lower(
        F.when(
            kind.isin(*_GROUPED_KINDS), F.regexp_replace(mention, _SEPARATOR, "")
        ).otherwise(mention)
    )


def generate_surrogate(
    kind: Column, normalized: Column, key: str, attempt: int
) -> Column:
    """Generate an entity's surrogate in normalised form. Deterministic for a given key and attempt."""
    extra_length = attempt // _ATTEMPTS_PER_FORMAT

    def generate_by_kind(seed: Column) -> Column:
        def scramble_value(
            prefix_pattern: str = "", suffix_pattern: str = ""
        ) -> Column:
            prefix, middle, suffix = (
                F.regexp_extract(
                    normalized,
                    f"(?i)^({prefix_pattern})(.*?)({suffix_pattern})$",
                    group,
                )
                for group in (1, 2, 3)
            )
            return F.concat(
                prefix,
                _scramble(F.concat(F.lit("0" * extra_length), middle), seed),
                suffix,
            )

        return (
            F.when(kind == "given_name", _build_given_name_map(key)[normalized])
            .when(kind == "surname", _generate_surname(normalized, seed, extra_length))
            .when(kind == "email", scramble_value(suffix_pattern=r"\.[^.]+"))
            .when(
                kind == "ipv4",
                _generate_ipv4(normalized, seed, any_length=extra_length > 0),
            )
            .when(kind == "card", _with_luhn_digit(scramble_value(prefix_pattern=".")))
            .when(
                kind == "iban",
                _with_iban_check_digits(scramble_value(prefix_pattern="..")),
            )
            .when(kind == "phone", scramble_value(prefix_pattern="."))
            .when(kind == "secret", scramble_value(prefix_pattern=f"{KEY_PREFIX}|"))
            .otherwise(scramble_value())
        )

    return _bind_once(
        F.sha2(F.concat_ws("\0", F.lit(key), kind, F.lit(attempt), normalized), 384),
        generate_by_kind,
    )


def format_surrogate(surrogate: Column, kind: Column, mention: Column) -> Column:
    """Apply a mention's separators and casing to a normalised surrogate."""

    def copy_case(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    separated = F.when(
        kind.isin(*_GROUPED_KINDS), _copy_separators(surrogate, mention)
    ).otherwise(surrogate)
    cased = F.array_join(
        F.zip_with(_characters(separated), _characters(mention), copy_case), ""
    )
    return F.when(kind.isin("given_name", "surname"), F.initcap(surrogate)).otherwise(
        cased
    )


def _copy_separators(number: Column, mention: Column) -> Column:
    """Insert the mention's separators into a number, from left to right."""

    def insert_separator(text: Column, position: Column) -> Column:
        character = F.substring(mention, position, 1)
        return F.when(
            character.rlike(_SEPARATOR), F.overlay(text, character, position, 0)
        ).otherwise(text)

    return F.aggregate(
        F.sequence(F.lit(1), F.length(mention)), number, insert_separator
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _seeded_randint(
    seed: Column, position: Column, upper_bound: Column | int
) -> Column:
    """Return a deterministic pseudo-random integer in ``[0, upper_bound)``."""
    return F.pmod(F.xxhash64(seed, position), F.lit(upper_bound)).cast("int")


def _sample_char(alphabet: Column, seed: Column, position: Column) -> Column:
    return _bind_once(
        alphabet,
        lambda letters: F.substring(
            letters, 1 + _seeded_randint(seed, position, F.length(letters)), 1
        ),
    )


def _scramble(text: Column, seed: Column) -> Column:
    """Replace each character with a random one of its class: digit, hex letter, or same-script vowel or consonant."""

    def scramble_chars(is_hexadecimal: Column) -> Column:
        def replace_char(character: Column, position: Column) -> Column:
            alphabet = F.when(character.rlike(r"\p{N}"), string.digits).when(
                character.rlike(_SEPARATOR), character
            )
            alphabet = alphabet.when(is_hexadecimal, "abcdef")
            for script in SCRIPTS:
                alphabet = alphabet.when(character.isin(*script.vowels), script.vowels)
                alphabet = alphabet.when(
                    character.rlike(script.pattern), script.consonants
                )
            return _sample_char(
                alphabet.otherwise(string.ascii_lowercase), seed, position
            )

        return F.array_join(F.transform(_characters(text), replace_char), "")

    return _bind_once(text.rlike("^[0-9a-f:-]+$"), scramble_chars)


def _build_given_name_map(key: str) -> Column:
    """Map each given name to the next name of the same script and gender, in a cycle ordered by keyed hash."""
    names, successors = [], []
    for group in GIVEN_NAMES:
        cycle = sorted(
            map(str.lower, group),
            key=lambda name: hashlib.sha384(f"{key}\0{name}".encode()).digest(),
        )
        names += cycle
        successors += cycle[1:] + cycle[:1]
    return F.map_from_arrays(
        F.split(F.lit(" ".join(names)), " "), F.split(F.lit(" ".join(successors)), " ")
    )


def _generate_surname(surname: Column, seed: Column, extra_syllables: int) -> Column:
    """Generate a pronounceable surname of similar length, with the same script and gendered suffix."""
    suffix = F.regexp_extract(surname, f"({'|'.join(GENDERED_ENDINGS)})$", 1)
    # Consonants and vowels alternate, and the stem ends in a consonant so that a suffix can follow.
    n_syllables = (
        F.greatest(F.floor((F.length(surname) - F.length(suffix)) / 2), F.lit(2)).cast(
            "int"
        )
        + extra_syllables
    )

    def sample_letter(position: Column) -> Column:
        alphabets = [
            F.when(
                surname.rlike(script.pattern),
                F.when(position % 2 == 0, script.consonants).otherwise(script.vowels),
            )
            for script in SCRIPTS
        ]
        return _sample_char(
            F.coalesce(*alphabets, F.lit(string.ascii_lowercase)), seed, position
        )

    return F.concat(
        F.array_join(
            F.transform(F.sequence(F.lit(0), 2 * n_syllables), sample_letter), ""
        ),
        suffix,
    )


def _generate_ipv4(address: Column, seed: Column, any_length: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_length:
            return _seeded_randint(seed, position, 256)
        octets_by_length = F.array(
            _seeded_randint(seed, position, 10),
            10 + _seeded_randint(seed, position, 90),
            100 + _seeded_randint(seed, position, 156),
        )
        return octets_by_length[F.length(octet) - 1]

    return F.array_join(
        F.transform(F.split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _with_luhn_digit(number: Column) -> Column:
    """Replace the last digit with a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def append_check_digit(payload: Column) -> Column:
        total = F.aggregate(
            F.transform(_characters(F.reverse(payload)), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return _bind_once(F.regexp_replace(number, ".$", ""), append_check_digit)


def _with_iban_check_digits(number: Column) -> Column:
    """Replace the third and fourth characters of an IBAN with valid ISO 7064 check digits."""

    def accumulate_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    def set_check_digits(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        account = F.substr(iban, F.lit(5))
        remainder = F.aggregate(
            _characters(F.concat(account, country, F.lit("00"))),
            F.lit(0),
            accumulate_mod97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return _bind_once(number, set_check_digits)
