"""Keyed pseudonymization with surrogates that preserve the type, gender, script and format of the original values.

All values of one format form a single cycle, in an order that can only be computed with the key, and a value's
surrogate is its successor in that cycle. No value maps to itself, and the mapping is deterministic and one-to-one
across documents and executors, without a lookup table.

Given names that are not in a name pool are the exception: they map to a pool name of the same script and gender, so
their surrogates are only guaranteed to be unique within a document.
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cache
from itertools import batched
from os.path import commonprefix

from shelfwatch.llm.pii_detection import (
    API_KEY_PREFIX,
    extract_digits,
    iban_remainder,
    luhn_sum,
)

# Vowel and consonant classes for Latin, Cyrillic and Greek. Substituting within a class keeps surrogates pronounceable.
_PHONETIC_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "çñćčłńřśšźżž",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_CODE_SYMBOLS = (string.digits, string.ascii_lowercase)
_HEX_SYMBOLS = (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Suffixes that mark the gender of a family name.
_GENDERED_ENDING = re.compile(
    r"(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|ας|[oe]va?|ová|sk[ia])$|$"
)
# Country calling codes have one to three digits and are prefix-free.
_DIALLING_PREFIX = re.compile(
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})(?: ?\(0\))?"
    r"|1(?=(?:\D*\d){10}$)|0|\(0(?!\d\d\)\D?\d{3}\D\d{4}$)|"
)
_FEISTEL_ROUNDS = 10
_SYMBOLS_PER_CYCLE = 64
_MAX_RESAMPLES = 64
_MAX_NAME_LENGTH = 40
_LETTERS = re.compile(r"[^\W\d_]+")
# Placeholder for a name in an email address while the rest of the address is replaced.
_NAME_PLACEHOLDER = "\0"


class SurrogateGenerator:
    """Generates surrogates from a secret ``key``. ``name_pools`` maps (script, gender) to given names."""

    def __init__(self, key: bytes, name_pools: Mapping[tuple[str, str], Sequence[str]]):
        self._key = hashlib.sha256(key).digest()
        self._pools = name_pools
        self._pool_of = {name: pool for pool in name_pools.values() for name in pool}

    def assign(
        self,
        entities: Collection[tuple[str, str]],
        genders: Mapping[str, str] | None = None,
    ) -> dict[tuple[str, str], str]:
        """Assign surrogates to the (kind, value) entities of one document, resolving collisions.

        Formatting variants of one value get variants of the same surrogate. If a surrogate collides with another
        entity's original value or surrogate, it advances further along its cycle for this document. If a document
        nearly exhausts a cycle, the original values of other entities are allowed as a last resort.
        ``genders`` maps given names to genders inferred from titles. Names in an email address reuse the surrogates
        of the matching name entities.
        """
        addresses = {value for kind, value in entities if kind == "email"}
        non_email_entities = {entity for entity in entities if entity[0] != "email"}
        surrogates = self._assign_apart(
            non_email_entities.union(*map(self._owner, addresses)), genders or {}
        )
        name_surrogates = {
            _normalize_name_for_address(name): surrogate
            for (kind, name), surrogate in surrogates.items()
            if kind.endswith("_name")
        }
        masked = {
            address: _mask_names(address, name_surrogates) for address in addresses
        }
        template_surrogates = self._assign_apart(
            {("email", template) for template, _ in masked.values()}, {}
        )
        for address, (template, replacements) in masked.items():
            surrogates["email", address] = "".join(
                map(
                    str.__add__,
                    template_surrogates["email", template].split(_NAME_PLACEHOLDER),
                    [*replacements, ""],
                )
            )
        return {entity: surrogates[entity] for entity in entities}

    def successor(self, kind: str, value: str, gender: str = "") -> str:
        """Return the next value in the cycle of all values of this kind and format."""
        match kind:
            case "given_name" | "family_name" if (
                value.isupper() and value != value.capitalize()
            ):
                return self.successor(kind, value.capitalize(), gender).upper()
            case "given_name" if len(self._pool_of.get(value, ())) > 1:
                return self._advance(kind, [value], [self._pool_of[value]])[0]
            case "given_name" if value not in self._pool_of and (
                pool := self._pool_for(value, gender)
            ):
                return pool[
                    int.from_bytes(
                        hashlib.blake2b(value.encode(), key=self._key).digest()
                    )
                    % len(pool)
                ]
            case "given_name" | "family_name":
                return self._respell(
                    kind,
                    value,
                    0,
                    _GENDERED_ENDING.search(value).start(),
                    _PHONETIC_CLASSES,
                )
            case "email":
                at_index = value.rindex("@")
                last_dot = value.rindex(".")
                alphabets = (string.digits, *_PHONETIC_CLASSES)
                return self._respell(
                    "domain",
                    self._respell(kind, value, 0, at_index, alphabets),
                    at_index,
                    last_dot,
                    alphabets,
                )
            case "phone":
                return self._respell(
                    kind,
                    value,
                    _DIALLING_PREFIX.match(value).end(),
                    len(value),
                    _CODE_SYMBOLS,
                )
            case "card":
                body = self._respell(kind, value, 1, len(value) - 1, _CODE_SYMBOLS)[:-1]
                return body + str(
                    (
                        luhn_sum(extract_digits(value))
                        - luhn_sum(extract_digits(body) + "0")
                    )
                    % 10
                )
            case "iban":
                account = self._respell(kind, value, 4, len(value), _CODE_SYMBOLS)[4:]
                return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account.replace(' ', '')):02d}{account}"
            case "ipv4":
                octets = value.split(".")
                new_octets = self._advance(
                    kind,
                    [int(octet) for octet in octets],
                    [_OCTETS[len(octet)] for octet in octets],
                )
                return ".".join(map(str, new_octets))
            case _:
                return self._respell(
                    kind,
                    value,
                    re.match(f"{API_KEY_PREFIX}?", value).end(),
                    len(value),
                    _HEX_SYMBOLS,
                )

    def _assign_apart(
        self, entities: set[tuple[str, str]], genders: Mapping[str, str]
    ) -> dict[tuple[str, str], str]:
        originals = {_canonicalize_value(*entity) for entity in entities}
        used: set[str] = set()
        cycle_steps: dict[tuple[str, str], tuple[str, int]] = {}
        surrogates = {}
        # Assign pool names first: only they cannot fall back to character substitution when their pool is exhausted.
        for kind, value in sorted(
            entities, key=lambda entity: (entity[1] not in self._pool_of, entity)
        ):
            entity_key, gender = (kind, _canonicalize_value(kind, value)), genders.get(
                value, ""
            )
            if entity_key not in cycle_steps:
                cycle_kind = kind
                steps = self._steps_to_free(
                    kind,
                    value,
                    gender,
                    lambda candidate: candidate in used or candidate in originals,
                )
                if not steps:
                    cycle_kind = (
                        "family_name"
                        if kind == "given_name" and value not in self._pool_of
                        else kind
                    )
                    steps = self._steps_to_free(
                        cycle_kind,
                        value,
                        "",
                        lambda candidate: candidate in used
                        or candidate == entity_key[1],
                    )
                cycle_steps[entity_key] = cycle_kind, steps or 1
            surrogate, (cycle_kind, steps) = value, cycle_steps[entity_key]
            for _ in range(steps):
                surrogate = self.successor(cycle_kind, surrogate, gender)
            used.add(_canonicalize_value(kind, surrogate))
            surrogates[kind, value] = surrogate
        return surrogates

    def _pool_for(self, name: str, gender: str) -> Sequence[str]:
        """Select a pool for an unknown name by script and gender, falling back to suffix similarity."""
        script = unicodedata.name(name[0], "").partition(" ")[0].lower()

        def common_suffix_lengths(pool: Sequence[str]) -> list[int]:
            return sorted(
                (
                    len(commonprefix([name[::-1], candidate[::-1]]))
                    for candidate in pool
                ),
                reverse=True,
            )

        pools = [
            pool
            for (pool_script, _), pool in self._pools.items()
            if pool_script == script
        ]
        return self._pools.get((script, gender)) or max(
            pools, key=common_suffix_lengths, default=()
        )

    def _owner(self, address: str) -> list[tuple[str, str]]:
        """Extract name entities from an address starting with a known given name, to keep their surrogates consistent."""
        words = [
            word.capitalize() for word in _LETTERS.findall(address.rpartition("@")[0])
        ]
        return (
            list(zip(("given_name", "family_name"), words))
            if words and words[0] in self._pool_of
            else []
        )

    def _steps_to_free(
        self, kind: str, value: str, gender: str, is_taken: Callable[[str], bool]
    ) -> int | None:
        for steps in range(1, _MAX_RESAMPLES):
            value = self.successor(kind, value, gender)
            if not is_taken(_canonicalize_value(kind, value)):
                return steps
        return None

    def _respell(
        self, kind: str, value: str, start: int, stop: int, alphabets: tuple[str, ...]
    ) -> str:
        """Substitute only the letters and digits in ``value[start:stop]``, preserving their alphabet and case."""
        symbols = list(value)
        replaceable_indices = [
            index
            for index in range(start, stop)
            if _get_replacement_alphabet(value[index].lower(), alphabets)
        ]
        for indices in batched(replaceable_indices, _SYMBOLS_PER_CYCLE):
            lowercased = [value[index].lower() for index in indices]
            replacements = self._advance(
                kind,
                lowercased,
                [_get_replacement_alphabet(symbol, alphabets) for symbol in lowercased],
            )
            for index, symbol in zip(indices, replacements):
                symbols[index] = symbol.upper() if value[index].isupper() else symbol
        return "".join(symbols)

    def _advance(
        self, kind: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> list:
        """Return the successor of ``symbols`` in the keyed cycle, treating them as a mixed-radix number."""
        number = 0
        for symbol, alphabet in zip(symbols, alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
        size = math.prod(map(len, alphabets))
        cycle_position = self._shuffle(kind, number, size, range(_FEISTEL_ROUNDS))
        number = self._shuffle(
            kind, (cycle_position + 1) % size, size, range(_FEISTEL_ROUNDS)[::-1]
        )
        next_symbols = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            next_symbols.append(alphabet[index])
        return next_symbols[::-1]

    def _shuffle(self, kind: str, number: int, size: int, rounds: range) -> int:
        """Apply a keyed Feistel permutation of ``range(size)`` with cycle walking. Reverse ``rounds`` to invert it."""
        half_bits = (size.bit_length() + 1) // 2
        while True:
            halves = list(divmod(number, 1 << half_bits))
            for round_index in rounds:
                round_hash = hashlib.blake2b(
                    f"{kind} {size} {round_index} {halves[1 - round_index % 2]}".encode(),
                    key=self._key,
                )
                halves[round_index % 2] ^= int.from_bytes(round_hash.digest()) % (
                    1 << half_bits
                )
            if (number := halves[0] << half_bits | halves[1]) < size:
                return number


def _normalize_name_for_address(name: str) -> str:
    return "".join(filter(str.isalpha, unicodedata.normalize("NFD", name.lower())))


def _mask_names(
    address: str, name_surrogates: Mapping[str, str]
) -> tuple[str, list[str]]:
    """Return the address with known names replaced by placeholders, and the surrogate for each placeholder.

    A name may directly follow another name or an initial.
    """
    local_part, _, domain = address.rpartition("@")
    replacements = []

    def mask_match(match: re.Match) -> str:
        word = match[0]
        normalized = _normalize_name_for_address(match[0])
        restore_case = (
            str.upper
            if word.isupper()
            else str.capitalize if word[0].isupper() else str.lower
        )
        for prefix_length in range(min(len(normalized), _MAX_NAME_LENGTH)):
            prefix = normalized[:prefix_length]
            suffix = normalized[prefix_length:]
            if suffix in name_surrogates and (
                prefix_length <= 1 or prefix in name_surrogates
            ):
                replacements.append(
                    restore_case(
                        _normalize_name_for_address(
                            name_surrogates.get(prefix, "") + name_surrogates[suffix]
                        )
                    )
                )
                return (
                    word[0] + _NAME_PLACEHOLDER
                    if prefix_length == 1
                    else _NAME_PLACEHOLDER
                )
        return word

    return f"{_LETTERS.sub(mask_match, local_part)}@{domain}", replacements


def _canonicalize_value(kind: str, value: str) -> str:
    """Return the canonical form shared by all formatting variants of a value."""
    if kind == "phone":
        return extract_digits(value[_DIALLING_PREFIX.match(value).end() :])
    if kind.endswith("_name"):
        return _normalize_name_for_address(value)
    if kind in ("card", "iban"):
        return re.sub("[ -]", "", value)
    return value if kind == "secret" else value.lower()


@cache
def _get_replacement_alphabet(symbol: str, alphabets: tuple[str, ...]) -> str:
    """Return the characters that may replace a lowercase symbol.

    Letters outside ``alphabets`` use characters of the same class from the same Unicode block.
    """

    def get_char_class(char: str) -> tuple | None:
        has_simple_case = len(char) == 1 and char.upper().lower() == char
        if not (has_simple_case and char.isalnum()) or any(
            char in alphabet for alphabet in alphabets
        ):
            return None
        return (
            unicodedata.category(char),
            unicodedata.name(char, "").split(" ")[0],
            char.upper() == char,
        )

    if get_char_class(symbol) is None:
        return next((alphabet for alphabet in alphabets if symbol in alphabet), "")
    block_start = ord(symbol) & ~0x7F
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 0x80))
        if get_char_class(char) == get_char_class(symbol)
    )
