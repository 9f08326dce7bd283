"""Checksum and format validators for candidate identifiers."""

from __future__ import annotations

import ipaddress

# Check letters for Spanish identity numbers (DNI), indexed by the number modulo 23.
_DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that each octet is at most 255, allowing any number of leading zeros."""
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def is_iban(text: str) -> bool:
    """Validate the length and ISO 7064 mod-97 checksum (first four characters moved to the end)."""
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_french_insurance_number(text: str) -> bool:
    number, check_digits = divmod(int(text.replace(" ", "")), 100)
    return check_digits == 97 - number % 97


def is_spanish_identity_number(text: str) -> bool:
    return _DNI_LETTERS[int(text[:8]) % 23] == text[-1]


def is_routing_number(text: str) -> bool:
    weighted = zip(extract_digits(text), [3, 7, 1] * 3, strict=True)
    return sum(digit * weight for digit, weight in weighted) % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Validate a US SSN by excluding ranges that are never issued; SSNs have no check digit."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0
