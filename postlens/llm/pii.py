"""Replacing personal data by consistent surrogates.

Detected entities are replaced by values of the same type and format, computed
from the entity and a secret key alone: the same entity gets the same surrogate
in every document, however it is written. The replacement is a keyed permutation
within a format, so two entities never share a surrogate.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.storage import table, text_slices

ROUNDS = 6
MAX_KEYS = 4

# Letters are replaced within their own alphabet and case.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "àâäçéèêëîïñôöùûü",
             "ÀÂÄÇÉÈÊËÎÏÑÔÖÙÛÜ", "áãåæìíòóõøúýčćđłńśšźżžąęěřůő", "άέήίόύώ", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя",
             "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ")
_PLACE = {char: (letters, k) for letters in ALPHABETS for k, char in enumerate(letters)}

# Given names by script and gender; a surrogate comes from the same list.
GIVEN_NAMES = [names.split() for names in (
    """Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alison Amanda Amelia Amélie Amy Ana Andrea
    Angela Angelika Anita Anja Ann Anna Anna-Lena Anne Anne-Marie Annette Antonia Ashley Astrid Aurélie Ava Barbara Beatriz
    Bettina Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Catherine Cécile Céline Charlotte Chiara Chloe
    Christina Christine Claire Clara Claudia Cristina Cynthia Daniela Deborah Diana Donna Dorothy Elena Elisabeth Elizabeth
    Ella Ellen Émilie Emily Emma Esther Eva Fatima Fiona Florence Francesca Françoise Gabriela Giulia Gloria Hannah Heather
    Heike Helen Helena Helga Hélène Ingrid Inés Irene Isabel Isabella Isabelle Jacqueline Jane Janet Jennifer Jessica Joan
    Johanna Joyce Juana Judith Julia Julie Juliette Karen Karin Katarzyna Kate Katharina Katherine Kathleen Katja Kelly
    Kimberly Laura Lauren Léa Lena Linda Lisa Lucía Lucy Madison Magdalena Manon Margaret Margarita Maria María Marie
    Marie-Claire Marina Marion Marta Martha Martina Mary Megan Melissa Mercedes Mia Michelle Mónica Monika Monique Nancy
    Natalia Nathalie Nicole Nina Olga Olivia Pamela Patricia Paula Petra Pilar Priya Rachel Rebecca Renate Rosa Ruth Sabine
    Samantha Sandra Sara Sarah Sharon Silvia Simone Sofia Sophia Sophie Stefanie Stephanie Susan Susanne Sylvie Teresa
    Theresa Ursula Valentina Valérie Vanessa Verónica Victoria Virginia Yasmin Yvonne Zoe""",
    """Aaron Adam Adrian Ahmed Alain Alan Albert Alejandro Alessandro Alexander Alexandre Alfred Ali Álvaro Andreas Andrew
    Andrés Anthony Antoine Antonio Arthur Benjamin Bernard Bernd Brandon Brian Bruno Carl Carlos Charles Christian Christoph
    Christopher Claude Daniel David Dennis Didier Diego Dieter Dirk Donald Douglas Edward Emmanuel Enrique Eric Ernst
    Ethan Eugene Felix Fernando Florian Francesco Francisco François Frank Franz Frédéric Friedrich Fritz Gabriel Gary
    George Gérard Gerhard Giovanni Giuseppe Gregory Guillaume Günter Gustav Hans Hans-Peter Harold Harry Hassan Heinrich
    Helmut Henri Henry Hermann Horst Hugo Ian Ibrahim Ignacio Isaac Jack Jacob Jacques Jakob James Jan Jason Javier Jean
    Jean-Luc Jean-Pierre Jeffrey Jens Jeremy Jérôme Jesús Joachim Johann Johannes John Jonas Jonathan Jorge José Joseph
    Joshua Juan Julien Jürgen Justin Karl Karl-Heinz Keith Kenneth Kevin Klaus Kurt Larry Laurent Lawrence Leon Liam Louis
    Luca Lucas Ludwig Luis Lukas Manfred Manuel Marc Marcel Marco Mario Markus Martin Matteo Matthew Matthias Maximilian Michael
    Michel Miguel Mohamed Mohammed Nathan Nicholas Nicolas Noah Olaf Oliver Olivier Oscar Otto Pablo Pascal Patrick Paul
    Pedro Peter Philip Philippe Piotr Rafael Rainer Ralf Ralph Ramón Raymond René Ricardo Richard Robert Roberto Roger
    Roland Ronald Ryan Samuel Scott Sean Sebastian Sergio Simon Stefan Stephen Steven Sven Theodor Thierry Thomas Timothy
    Tobias Tyler Uwe Vincent Walter Werner William Wolfgang Xavier Yves Zachary""",
    """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Евгения Екатерина Елена Елизавета
    Зинаида Инна Ирина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга
    Полина Раиса Светлана София Тамара Татьяна Юлия Яна""",
    """Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
    Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев
    Леонид Максим Михаил Никита Николай Олег Павел Пётр Роман Сергей Степан Тимофей Фёдор Юрий Яков""",
    """Αγγελική Αθηνά Αικατερίνη Αλεξάνδρα Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα
    Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα Παρασκευή Σοφία Χριστίνα""",
    """Αθανάσιος Αλέξανδρος Ανδρέας Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ευάγγελος Ηλίας Ιωάννης
    Κώστας Κωνσταντίνος Μιχάλης Νίκος Νικόλαος Παναγιώτης Παύλος Πέτρος Σπύρος Χρήστος""")]
_GIVEN = {name: (names, k) for names in GIVEN_NAMES for k, name in enumerate(names)}
_TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Sir Mme Mlle Monsieur Madame Herr Frau Señor Señora Sr Sra Господин Госпожа "
                    "Κύριος Κυρία".split())
_PARTICLES = frozenset("von van der den de la le du del della di da dos zu".split())
# Second family names, as used in Spanish, are told from other capitalised words by this list.
_SECOND = frozenset("""Álvarez Alonso Blanco Castillo Castro Cruz Delgado Díaz Domínguez Fernández Flores García Gil Gómez
    González Gutiérrez Hernández Herrera Jiménez López Marín Martín Martínez Medina Molina Morales Moreno Muñoz Navarro
    Núñez Ortega Ortiz Pérez Ramírez Ramos Reyes Rivera Rodríguez Romero Rubio Ruiz Sánchez Santos Sanz Serrano Suárez
    Torres Vargas Vázquez""".split())

_UPPER = "A-ZÀ-ÖØ-ÞČĆĐŁŃŚŠŹŻŽΆΈ-ΏΑ-ΫЀ-Я"
_CAPITALISED = rf"[{_UPPER}](?:[\w'’-]*[^\W_])?"
_MENTION = re.compile(rf"(?<![\w'’-]){_CAPITALISED}")
# Capitalised words of one sentence in a row, with initials, titles and the particles of family names.
_PART = rf"(?:(?:{'|'.join(sorted(_TITLES))}|[{_UPPER}])\.|{_CAPITALISED})"
_ROW = re.compile(rf"(?<![\w'’-]){_PART}(?:\x20(?:(?:{'|'.join(sorted(_PARTICLES))})\x20){{0,3}}{_PART})+")
_MIDDLE = re.compile(rf"[{_UPPER}]\.?|[А-ЯЁ][а-яё]+(?:ич|вна|чна)")
_OWNER = re.compile("['’]s$")

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![\w]|\.[0-9])",
    "card": r"(?<![\w.+-])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![\w]|[.-][0-9])",
    "ssn": r"(?<![\w.+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w]|[.-][0-9])",
    "phone": r"(?<![\w.+-])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)[\x20.-]?|[0-9]{2,4}[\x20.-])"
             r"[0-9]{3,4}[\x20.-][0-9]{3,4}(?![\w]|[.-][0-9])",
}
_NUMBERS = re.compile("|".join(f"(?P<{k}>{p})".replace(r"\1", "(?P=gap)").replace(r"([\x20-]?)", r"(?P<gap>[\x20-]?)")
                               for k, p in PATTERNS.items() if k != "email"))
_EMAIL = re.compile(PATTERNS["email"])
_DIGIT = re.compile("[0-9]")


def _given(word: str) -> tuple[list[str], int] | None:
    """The list that holds a given name, and its place there."""
    return _GIVEN.get(word) or (_GIVEN.get(word.capitalize()) if word.isupper() else None)


def _names_in_row(words: list[str]) -> Iterator[tuple[int, int]]:
    """First and last word of each person's name in a row of capitalised words.

    A name starts with a title or a known given name and ends with the family name.
    """
    at, count = 0, len(words)
    while at < count:
        head = at
        while head < count and words[head].rstrip(".") in _TITLES:
            head += 1
        last = head
        while last < count and (_given(words[last]) or last > head and _MIDDLE.fullmatch(words[last])):
            last += 1
        unknown = last == head
        if last == at:
            at += 1
            continue
        while last < count and words[last] in _PARTICLES:
            last += 1
        if last == count:
            # The last of several given names is the family name, as in "Henry James".
            last -= 1
        elif last + 1 < count and (words[last + 1] in _SECOND or unknown and words[last + 1] not in _PARTICLES):
            last += 1
        if last > at:
            yield at, last
        at = last + 1


def _full_names(text: str) -> Iterator[tuple[int, int]]:
    for row in _ROW.finditer(text):
        spans = [(m.start() + row.start(), m.end() + row.start()) for m in re.finditer(r"[^\x20]+", row[0])]
        for first, last in _names_in_row([text[a:b] for a, b in spans]):
            start, end = spans[first][0], spans[last][1]
            yield start, start + len(_OWNER.sub("", text[start:end]))


def _name_parts(name: str) -> tuple[list[str], str]:
    """Given names and family name of a full name; titles and particles belong to neither."""
    words = [w for w in name.split(" ") if w.rstrip(".") not in _TITLES and w not in _PARTICLES]
    known = 0
    while known < len(words) - 1 and (_given(words[known]) or known and _MIDDLE.fullmatch(words[known])):
        known += 1
    return words[:known], " ".join(words[known:])


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities in a text, in order and without overlaps."""
    found = [(m.start(), m.end(), "email") for m in _EMAIL.finditer(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), m.end(), m.lastgroup if m.lastgroup != "gap" else "card") for m in _NUMBERS.finditer(text)]
    names = list(_full_names(text))
    found += [(a, b, "name") for a, b in names]
    if names:
        # Later, people are often called by one of their names only.
        short = {w for a, b in names for part in [_name_parts(text[a:b])] for w in [*part[0], *part[1].split(" ")] if len(w) > 2}
        for m in _MENTION.finditer(text, names[0][1]):
            word = _OWNER.sub("", m[0])
            if word in short:
                found.append((m.start(), m.start() + len(word), "name"))
    kept: list[tuple[int, int, str]] = []
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if not kept or entity[0] >= kept[-1][1]:
            kept.append(entity)
    return kept


def _stream(key: bytes, *parts: str) -> Iterator[int]:
    seed, block = "\0".join(parts).encode("utf-8", "replace"), 0
    while True:
        yield from hashlib.blake2b(seed + block.to_bytes(4, "big"), key=key[:64]).digest()
        block += 1


def permuted(text: str, key: bytes, kind: str) -> str:
    """A keyed one-to-one replacement of the letters and digits of ``text``, each within its own alphabet.

    Each round shifts one half of the characters by amounts drawn from the other half (a Feistel network).
    """
    places = [k for k, char in enumerate(text) if char in _PLACE]
    chars = list(text)
    pattern = "".join(_PLACE[c][0][0] if c in _PLACE else c for c in text)
    for turn in range(ROUNDS):
        moved, fixed = places[turn % 2:: 2], places[1 - turn % 2:: 2]
        shifts = _stream(key, kind, pattern, str(turn), "".join(chars[k] for k in fixed))
        for k in moved:
            letters, place = _PLACE[chars[k]]
            chars[k] = letters[(place + next(shifts) + 256 * next(shifts)) % len(letters)]
    return "".join(chars)


def _check_digit(digits: str) -> int:
    """Luhn check digit that completes ``digits``."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _refill(text: str, replacement: str) -> str:
    """``text`` with its letters and digits taken from ``replacement`` in order."""
    chars = iter(replacement)
    return "".join(next(chars) if c.isalnum() else c for c in text)


def _name_surrogate(name: str, key: bytes, given: list[str], family: str) -> str:
    """``name`` with its given names moved within their lists and all other names permuted.

    How far a given name moves depends on the family name alone, so people of one family stay distinct.
    """
    words = []
    for word in name.split(" "):
        if word.rstrip(".") in _TITLES or word in _PARTICLES:
            words.append(word)
        elif word in given and _given(word):
            names, place = _given(word)
            draw = _stream(key, "given", family.lower())
            new = names[(place + next(draw) + 256 * next(draw)) % len(names)]
            words.append(new.upper() if word.isupper() else new)
        else:
            changed = permuted(word.lower(), key, "family")
            words.append("".join(c.upper() if old.isupper() else c for c, old in zip(changed, word)))
    return " ".join(words)


def replacements(text: str, key: bytes) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and surrogate of the entities in a text; a given name alone means the person named last."""
    found, people = [], {}
    for start, end, kind in find_entities(text):
        entity = text[start:end]
        if kind == "name" and " " not in entity:
            given, family = ([entity], people[entity]) if entity in people else ([], entity)
            found.append((start, end, kind, _name_surrogate(entity, key, given, family)))
            continue
        if kind == "name":
            given, family = _name_parts(entity)
            people.update(dict.fromkeys(given, family))
        found.append((start, end, kind, surrogate(entity, kind, key)))
    return found


def surrogate(entity: str, kind: str, key: bytes) -> str:
    """The replacement of an entity: same type, format, script, gender and validity of check digits."""
    if kind == "email":
        # The last part of the domain stays, and letter case does not tell addresses apart.
        head, _, end = entity.rpartition(".")
        return f"{permuted(head.lower(), key, kind)}.{end}"
    if kind == "name":
        return _name_surrogate(entity, key, *_name_parts(entity))
    if kind == "ip":
        number = "".join(f"{int(part):02x}" for part in entity.split("."))
        left, right = int(number[:4], 16), int(number[4:], 16)
        for turn in range(ROUNDS):
            draw = _stream(key, kind, str(turn), str(right))
            left, right = right, left ^ (next(draw) << 8 | next(draw))
        return f"{left >> 8}.{left & 255}.{right >> 8}.{right & 255}"
    plain = "".join(c for c in entity if c.isalnum())
    if kind == "card":
        body = permuted(plain[:-1], key, kind)
        return _refill(entity, body + str((int(plain[-1]) - _check_digit(plain[:-1]) + _check_digit(body)) % 10))
    if kind == "iban":
        return _refill(entity, plain[:2] + permuted(plain[2:], key, kind))
    # The country code of a phone number stays; the number itself is the same however it is written.
    prefix = re.match(r"\+[0-9]{1,3}(?=\D)", entity) if kind == "phone" else None
    keep = len(prefix[0]) if prefix else 0
    return entity[:keep] + _refill(entity[keep:], permuted(plain[max(0, keep - 1):], key, kind))


def _clashes(docs: DataFrame, key: bytes) -> int:
    """How many entities have a surrogate that is some other real entity of the corpus."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = {(text[a:b], new) for text in part for a, b, _, new in replacements(text, key)}
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)],
                                                 ["real", "new"])

    found = docs.select("text").mapInArrow(pairs, "real string, new string")
    # One pass: each value counts as real or new, and a clash is both.
    sides = found.select(F.explode(F.array(F.struct(F.col("real").alias("value"), F.lit(1).alias("side")),
                                           F.struct(F.col("new").alias("value"), F.lit(2).alias("side")))).alias("v"))
    both = sides.groupBy("v.value").agg(F.min("v.side").alias("low"), F.max("v.side").alias("high"))
    return both.filter("low < high").count()


def clash_free_key(docs: DataFrame, key: bytes, tries: int = MAX_KEYS) -> bytes:
    """``key``, or one derived from it, under which the fewest surrogates are real entities of the corpus."""
    best = None
    for turn in range(tries):
        derived = hashlib.blake2b(turn.to_bytes(4, "big"), key=key[:64]).digest()
        clashes = _clashes(docs, derived)
        if best is None or clashes < best[0]:
            best = clashes, derived
        if not clashes:
            break
    return best[1]


def pseudonymised(text: Column, key: bytes) -> Column:
    """Struct column ``(text, n_entities, entities)``: the new text, and ``kind:start:end`` of what was replaced.

    Positions are code points of the original text. A null text stays null and has no entities.
    """

    @F.arrow_udf("struct<text string, n_entities long, entities string>")
    def replace(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            if not value.is_valid:
                rows.append((None, 0, ""))
                continue
            text, parts, at = value.as_py(), [], 0
            found = replacements(text, key)
            for start, end, _, new in found:
                parts += text[at:start], new
                at = end
            rows.append(("".join(parts) + text[at:], len(found), ",".join(f"{k}:{a}:{b}" for a, b, k, _ in found)))
        columns = list(zip(*rows)) or [[]] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))],
            ["text", "n_entities", "entities"])

    return replace(text)


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes = b"corpus") -> DataFrame:
    """Every document with its personal data replaced. Pass a secret ``key`` for data that leaves the house."""
    docs = table(spark, tables_dir, "documents")
    found = pseudonymised(F.col("text"), clash_free_key(docs, key))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
