"""Example sentences with numbers that are, or only look like, card and phone numbers.

All numbers are invented by a seeded generator, so every run makes the same
examples and knows which of them are personal data.
"""

from __future__ import annotations

import random

# Words that stand before a number and say what it is, in the languages of the corpora at hand.
CARD_WORDS = ["card", "Visa", "credit", "Karte", "carte", "tarjeta", "Mastercard", "Amex"]
PHONE_WORDS = ["call", "tel", "Tel.", "phone", "fax", "mobile", "cell", "Telefon", "téléphone", "teléfono", "móvil", "Handy"]
OTHER_WORDS = ["order", "ref", "invoice", "serial", "ISBN", "Nr.", "no.", "lot", "part", "item", "id", "version", "pedido", "facture"]
# Words after a number that count or measure something.
UNITS = ["units", "pieces", "kg", "km", "EUR", "USD", "%", "Stück", "items", "rows", "tons"]
PROSE = ["and", "the", "then", "pay", "see", "was", "with", "von", "les", "para", "x", "now", "there", "he said", "again"]


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def make_examples(n: int, seed: int = 0) -> list[tuple[str, int, int, bool]]:
    """``n`` texts, each with the place (start, end) of one number in it and whether that is personal data."""
    draw = random.Random(seed)

    def digits(k: int) -> str:
        return "".join(draw.choices("0123456789", k=k))

    def card() -> str:
        start = draw.choice(["4", "4", "51", "53", "55", "2221", "60"])
        number = start + digits(15 - len(start))
        number += check_digit(number)
        return spaced(number, draw.choice(["", "", " ", "-"]))

    def spaced(number: str, by: str) -> str:
        return by.join(number[i : i + 4] for i in range(0, len(number), 4))

    def phone() -> str:
        area, exchange = (draw.choice("23456789") + digits(2) for _ in range(2))
        shape = draw.choice(["({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "{}-{}-{}", "{}.{}.{}", "{} {} {}"])
        return shape.format(area, exchange, digits(4))

    def figures() -> str:
        """Three counts side by side, as in a table or a sentence."""
        return " ".join([str(draw.randint(100, 999)), str(draw.randint(100, 999)), str(draw.randint(1000, 9999))])

    def long_code() -> str:
        return spaced(digits(16), draw.choice(["", " ", "-"])) if draw.random() < 0.6 else digits(draw.randint(12, 19))

    def part_of_code() -> str:
        return f"{digits(3)}-{digits(3)}-{digits(4)}"

    examples = []
    for _ in range(n):
        kind = draw.choice(["card", "phone", "figures", "code", "part", "inside"])
        number = {"card": card, "phone": phone, "figures": figures, "code": long_code}.get(kind, part_of_code)()
        before, after = draw.choice(PROSE) + " ", draw.choice([" ", ". ", ", ", ""]) + draw.choice(PROSE)
        if kind in ("card", "phone"):
            named = draw.random() < (0.9 if number.count(" ") == 2 and kind == "phone" else 0.5)
            if named:
                before += draw.choice(CARD_WORDS if kind == "card" else PHONE_WORDS) + draw.choice([" ", ": "])
            if draw.random() < 0.3:  # two of them side by side
                other = (card if kind == "card" else phone)()
                if draw.random() < 0.5:
                    before += other + " "
                else:
                    after = " " + other + after
        elif kind == "inside":  # a longer number goes on before or after it
            side = draw.choice(["before", "after", "both"])
            before += (digits(2) + "-") * (side != "after")
            after = ("-" + digits(1)) * (side != "before") + after
        else:
            if kind != "figures" or draw.random() < 0.2:
                before += draw.choice(OTHER_WORDS) + draw.choice([" ", ": "])
            if kind == "figures" and draw.random() < 0.5:
                after = " " + draw.choice(UNITS) + after
            elif draw.random() < 0.3:
                after = " " + str(draw.randint(1, 99_999)) + after
        examples.append((before + number + after, len(before), len(before) + len(number), kind in ("card", "phone")))
    return examples
