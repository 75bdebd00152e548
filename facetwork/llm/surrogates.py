"""Replace personal data in texts with keyed surrogates of the same type.

Emails, phone numbers, IP addresses, card numbers, secrets and person names are
found in whole texts.  Every distinct entity gets one surrogate for the whole
corpus, derived with a secret key, in the format of each place it stands in.
Surrogates are checked against each other and against all real entities, and
drawn again where they clash, so different people stay different and one
person stays one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetwork.jobs import pii_salt
from facetwork.llm.columns import free_names

# Given names by script and gender: they mark a person's name, and supply the surrogates.
GIVEN_NAMES = {
    ("latin", "f"): ["Anna", "Maria", "Laura", "Julia", "Sarah", "Emma", "Claire", "Sofia", "Elena", "Camille"],
    ("latin", "m"): ["Thomas", "Peter", "John", "Martin", "Pierre", "Carlos", "David", "Michael", "Lukas", "Antonio"],
    ("cyrillic", "f"): ["Анна", "Мария", "Елена", "Ольга", "Наталья", "Ирина", "Татьяна", "Светлана"],
    ("cyrillic", "m"): ["Иван", "Сергей", "Дмитрий", "Алексей", "Николай", "Михаил", "Андрей", "Павел"],
    ("greek", "f"): ["Μαρία", "Ελένη", "Κατερίνα", "Σοφία", "Αγγελική", "Δήμητρα"],
    ("greek", "m"): ["Γιώργος", "Δημήτρης", "Νίκος", "Κώστας", "Παναγιώτης", "Ανδρέας"],
}
# Syllables of made-up family names, and endings that go with the bearer's gender.
_SYLLABLES = {
    "latin": ["ba", "den", "fo", "gar", "hel", "ka", "lin", "mor", "ne", "ral", "sto", "ver"],
    "cyrillic": ["ба", "вер", "гро", "до", "зар", "ка", "лом", "мир", "не", "рос", "ту", "шел"],
    "greek": ["βα", "γαρ", "δε", "κα", "λα", "μι", "νι", "πα", "ρο", "σα", "τσι", "φω"],
}
_ENDINGS = {("cyrillic", "f"): "ова", ("cyrillic", "m"): "ов", ("greek", "f"): "ου", ("greek", "m"): "ος"}
_NAME_KIND = {name: key for key, names in GIVEN_NAMES.items() for name in names}

_NAMES = "|".join(sorted(_NAME_KIND, key=len, reverse=True))
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
PATTERNS = re.compile("|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]*\w@[\w-]+(?:\.[\w-]+)+)",
    r"""(?i:token|secret|password|api[_-]?key)["']?\s*[=:]\s*["'](?P<secret>[^\s"']{8,})(?=["'])""",
    rf"(?P<ip>(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9]))",
    r"(?P<ip6>(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){3,7}[0-9A-Fa-f]{0,4}(?![\w:]))",
    r"(?P<phone>(?<![\w.+])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])"
    r"|(?<![\w.+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
    r"|(?<![\w.+-])[0-9]{3}(?P<gap>[ .-])[0-9]{3}(?P=gap)[0-9]{4}(?![\w-]))",
    r"(?P<card>(?<![\w.])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9])|(?<![\w.])3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![0-9]))",
    rf"(?P<name>(?<!\w)(?:{_NAMES}) [^\W\d_]{{2,}}(?:-[^\W\d_]{{2,}})*)",
]))
# A text without any of these words, digits and @ holds no entity; most texts are settled by that.
_DIGIT_OR_AT = re.compile("[0-9@]")
_SECRET_MARKS = ("token", "secret", "password", "key")
# Largest number of texts whose surrogates are broadcast; with more, texts are shuffled to them.
BROADCAST_TEXTS = 100_000
# Attempts to find surrogates without a clash.
MAX_ATTEMPTS = 100
# First digits of the card issuers.
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|35|6(?:011|5|4[4-9])")


def _is_card(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0 and _ISSUERS.match(digits) is not None


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of every entity; different writings of one entity share the value."""
    if not _DIGIT_OR_AT.search(text) and not any(name in text for name in _NAME_KIND):
        small = text.lower()
        if not any(mark in small for mark in _SECRET_MARKS):
            return
    for m in PATTERNS.finditer(text):
        kind = m.lastgroup
        start, end = m.span(kind)
        value = m.group(kind)
        if kind in ("phone", "card"):
            value = re.sub(r"[^0-9+]", "", value)
            if kind == "card" and not _is_card(value):
                continue
        elif kind == "email":
            value = value.lower()
        elif kind == "ip6":
            try:
                value = str(IPv6Address(value))
            except ValueError:
                continue
        elif kind == "name" and not value.split(" ")[1][0].isupper():
            continue
        elif kind == "secret" and not any(c.isalnum() for c in value):
            continue  # already masked, such as ********
        yield start, end, kind, value


class _Draw:
    """Keyed pseudo-random choices for one entity and attempt."""

    def __init__(self, key: bytes, *what: object):
        self.seed, self.n, self.pool = "\0".join(map(str, what)).encode(), 0, 0
        self.key, self.left = key, 0

    def below(self, n: int) -> int:
        if self.left < 1 << 32:
            self.pool = int.from_bytes(blake2b(self.seed + self.n.to_bytes(4, "big"), key=self.key).digest(), "big")
            self.n, self.left = self.n + 1, 1 << 512
        self.pool, got = divmod(self.pool, n)
        self.left //= n
        return got

    def like(self, text: str) -> str:
        """Digits for digits and letters for letters; hexadecimal text stays so."""
        small = "abcdef" if re.fullmatch(r"[0-9a-f]+", text) else "abcdefghijklmnopqrstuvwxyz"
        return "".join(str(self.below(10)) if c.isdigit() else small[self.below(len(small))].upper() if c.isupper()
                       else small[self.below(len(small))] if c.isalpha() else c for c in text)


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate of an entity at an attempt; later attempts give other ones."""
    draw = _Draw(key, kind, value, attempt)
    if kind == "email":
        local, domain = value.split("@", 1)
        return f"{draw.like(local)}{'x' * (attempt // 8)}@{_Draw(key, 'domain', domain).like('abcdef')}.example"
    if kind == "ip":
        return ".".join(str(1 + draw.below(223 if i == 0 else 254)) for i in range(4))
    if kind == "ip6":
        return ":".join(["2001", *(f"{1 + draw.below(65535):x}" for _ in range(7))])
    if kind == "phone":
        code = 2 if value.startswith("+") else 0
        return value[:code] + "".join(str(draw.below(10)) for _ in value[code:])
    if kind == "card":
        issuer = value[:1] if value[0] == "4" else value[:4]
        body = issuer + "".join(str(draw.below(10)) for _ in value[len(issuer):-1])
        return next(body + c for c in "0123456789" if _is_card(body + c))
    if kind == "name":
        script, gender = _NAME_KIND[value.split(" ")[0]]
        names, parts = GIVEN_NAMES[script, gender], _SYLLABLES[script]
        family = "".join(parts[draw.below(len(parts))] for _ in range(3 + attempt // 8)) + _ENDINGS.get((script, gender), "")
        return f"{names[draw.below(len(names))]} {family.capitalize()}"
    return draw.like(value) + draw.like("a" * (attempt // 4))


def write_like(found: str, value: str, kind: str) -> str:
    """A surrogate in the punctuation of the place it goes to."""
    if kind in ("phone", "card"):
        digits = iter(value.lstrip("+"))
        return "".join(next(digits) if "0" <= c <= "9" else c for c in found)
    return value.upper() if kind == "email" and found.isupper() else value


def _map(df: DataFrame, run, schema: str) -> DataFrame:
    return df.mapInArrow(lambda batches: (run(b) for b in batches), schema)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) of distinct entities, free of clashes.

    A surrogate that is also a real entity, or that an entity with fewer
    attempts (or a smaller value) has, is drawn again until none is left.
    Emails, secrets and names grow longer after some attempts; the others have
    millions of forms, and a corpus that uses them up is refused.
    """
    def draw(b: pa.RecordBatch) -> pa.RecordBatch:
        made = [surrogate(key, *x) for x in zip(*(b.column(i).to_pylist() for i in range(3)))]
        return pa.RecordBatch.from_arrays([*b.columns, pa.array(made, pa.string())], ["kind", "value", "attempt", "surrogate"])

    real = entities.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    state = entities.select("kind", "value", F.lit(0).alias("attempt"))
    for _ in range(MAX_ATTEMPTS):
        drawn = _map(state, draw, "kind string, value string, attempt int, surrogate string").checkpoint()
        first = drawn.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"))
        judged = drawn.join(first, ["kind", "surrogate"]).join(real, ["kind", "surrogate"], "left").withColumn(
            "clash", F.col("real").isNotNull() | (F.col("first.value") != F.col("value"))).checkpoint()
        if judged.where("clash").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        state = judged.select("kind", "value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
    raise RuntimeError(f"Some entities have no free surrogate after {MAX_ATTEMPTS} attempts")


def replace_personal_data(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """The documents with surrogates in their texts, and `n_replaced` entities each.

    All rows and columns are kept, whatever their names (but for a column
    n_replaced, which is replaced), texts
    without entities stay as they are, null texts stay null, equal texts get
    equal results, and an empty table gives an empty result.
    """
    docs = docs.drop("n_replaced")
    text_key = F.xxhash64(F.col(text_col))
    key_name, known_name = free_names(docs, "text_key", "surrogates")

    def detect(b: pa.RecordBatch) -> pa.RecordBatch:
        rows = {(k, kind, value) for k, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist())
                for _, _, kind, value in find_entities(t or "")}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in
                                           enumerate((pa.int64(), pa.string(), pa.string()))], ["text_key", "kind", "value"])

    found = _map(docs.select(text_key.alias("text_key"), F.col(text_col)), detect,
                 "text_key long, kind string, value string").distinct().checkpoint()
    surrogates = assign_surrogates(found.select("kind", "value").distinct().checkpoint(), key)
    of_text = found.join(surrogates, ["kind", "value"]).groupBy(F.col("text_key").alias(key_name)).agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias(known_name)).checkpoint()
    if of_text.count() <= BROADCAST_TEXTS:
        of_text = F.broadcast(of_text)
    names = [*docs.columns, "n_replaced"]
    place = docs.columns.index(text_col)

    def replace(b: pa.RecordBatch) -> pa.RecordBatch:
        columns, known = list(b.columns), b.column(len(names) - 1)
        counts = [0] * b.num_rows
        if known.null_count < b.num_rows:
            texts = columns[place].to_pylist()
            for row, entities in enumerate(known.to_pylist()):
                if entities:
                    texts[row], counts[row] = _rewrite(texts[row], {(x["kind"], x["value"]): x["surrogate"] for x in entities})
            columns[place] = pa.array(texts, pa.string())
        columns[-1] = pa.array(counts, pa.int32())
        return pa.RecordBatch.from_arrays(columns, names)

    schema = docs.select("*", F.lit(0).alias("n_replaced")).schema
    with_map = docs.join(of_text, text_key == F.col(key_name), "left").drop(key_name)
    return _map(with_map, replace, schema)


def _rewrite(text: str, surrogates: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with its entities replaced, and their number."""
    parts, at, n = [], 0, 0
    for start, end, kind, value in find_entities(text):
        parts += [text[at:start], write_like(text[start:end], surrogates[kind, value], kind)]
        at, n = end, n + 1
    return "".join(parts) + text[at:], n


def surrogate_key(spark: SparkSession) -> bytes:
    """The secret of all surrogates, derived from the salt of hashed identifiers."""
    return blake2b(pii_salt(spark).encode()).digest()


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))
