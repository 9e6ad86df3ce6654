"""Normalize chat records with different layouts into canonical turns, using native Spark functions.

A record's *fingerprint* is a hash of its nested JSON field paths, such as ``messages[].role``. Each layout declares
the paths of its turns, which determine the fingerprints it accepts. Paths that no layout references are excluded from
the hash, so ids and other metadata do not affect layout detection.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.corpus import let, clean_text

MAX_TURNS_PER_RECORD = 256


def _extract_values(variant: Column, path: str) -> Column:
    """Extract all values at a path of a variant, in order. ``[]`` matches every element of an array."""
    prefix, wildcard, suffix = path.partition("[]")
    if not wildcard:
        return F.array(F.try_variant_get(variant, f"${prefix}", "variant"))
    elements = F.coalesce(
        F.try_variant_get(variant, f"${prefix}", "array<variant>"), F.array()
    )
    return F.flatten(
        F.transform(elements, lambda element: _extract_values(element, suffix))
    )


def _extract_texts(variant: Column, paths: Sequence[str]) -> Column:
    """Extract the scalar values at the given paths as strings, skipping nulls, arrays and objects."""

    def scalar_to_string(value: Column) -> Column:
        return F.when(
            ~F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), value.cast("string")
        )

    return F.array_compact(
        F.transform(
            F.concat(*(_extract_values(variant, f".{path}") for path in paths)),
            scalar_to_string,
        )
    )


def _build_turn(role: Column, texts: Column) -> Column:
    return F.struct(
        role.alias("role"),
        F.array_join(F.array_remove(texts, ""), "\n\n").alias("text"),
    )


@dataclass(frozen=True)
class TurnSpec:
    """A single turn with a fixed role, joining the texts at ``paths`` with blank lines. Omitted if all are null."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Column) -> Column:
        def build_optional_turn(texts: Column) -> Column:
            return F.when(
                F.size(texts) > 0, F.array(_build_turn(F.lit(self.role), texts))
            ).otherwise(F.array())

        return let(_extract_texts(record, self.paths), build_optional_turn)


@dataclass(frozen=True)
class MessageListSpec:
    """One turn per array element, read from the given role and text paths. Missing values become empty strings."""

    path: str
    role: str
    texts: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [f"{self.path}[].{subpath}" for subpath in (self.role, *self.texts)]

    def turns(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            role = F.try_variant_get(message, f"$.{self.role}", "string")
            mapped_roles = (
                F.when(role == alias, canonical)
                for alias, canonical in self.role_names.items()
            )
            return _build_turn(
                F.coalesce(*mapped_roles, role, F.lit("")),
                _extract_texts(message, self.texts),
            )

        return F.transform(_extract_values(record, f".{self.path}[]"), message_to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """A chat record schema, defined by its turn specs in conversation order and its optional field paths."""

    name: str
    parts: Sequence[TurnSpec | MessageListSpec]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> Iterator[str]:
        for count in range(len(self.optional) + 1):
            for omitted in combinations(self.optional, count):
                yield hashlib.sha256(
                    " ".join(sorted(self.paths - set(omitted))).encode()
                ).hexdigest()


_SYSTEM_TURN = TurnSpec("system", ["system"])

LAYOUTS = (
    ChatLayout(
        "messages",
        [
            _SYSTEM_TURN,
            MessageListSpec("messages", "role", ["content[].text", "content"]),
        ],
        optional=["system", "messages[].content", "messages[].content[].text"],
    ),
    ChatLayout(
        "conversations",
        [
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
        optional=["system"],
    ),
    ChatLayout("turns", [MessageListSpec("turns", "role", ["text"])]),
    ChatLayout(
        "prompt",
        [
            _SYSTEM_TURN,
            TurnSpec("user", ["prompt"]),
            TurnSpec("assistant", ["completion"]),
        ],
        optional=["system"],
    ),
    ChatLayout(
        "question",
        [
            _SYSTEM_TURN,
            TurnSpec("user", ["question"]),
            TurnSpec("assistant", ["answer"]),
        ],
        optional=["system"],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnSpec("user", ["instruction", "input"]),
            TurnSpec("assistant", ["output"]),
        ],
        optional=["system", "input"],
    ),
)


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted, distinct field paths, traversing up to ``max_depth`` levels of objects and arrays."""

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        fields = F.map_entries(
            F.try_variant_get(parent.value, "$", "map<string, variant>")
        )
        elements = F.try_variant_get(parent.value, "$", "array<variant>")
        return F.coalesce(
            F.transform(
                fields,
                lambda entry: build_node(
                    F.concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            F.transform(
                elements,
                lambda element: build_node(
                    F.concat_ws("", parent.path, F.lit("[]")), element
                ),
            ),
            F.array(parent),
        )

    nodes = F.array(build_node(F.lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = F.flatten(F.transform(nodes, expand_node))
    return F.sort_array(F.array_distinct(F.array_compact(nodes.path)))


def normalize_record(
    variant: Column, layouts: Sequence[ChatLayout] = LAYOUTS
) -> Column:
    """Return a struct of the record's ``fingerprint``, ``layout`` name and ``turns``, each with a role and text.

    ``layout`` and ``turns`` are null if the record is null, matches no layout or mixes fields from several. If
    multiple layouts accept the same fingerprint, the first takes precedence.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)

    def normalize(record: Column) -> Column:
        def match_layout(fingerprint: Column) -> Column:
            def build_result(name: str | None, turns: Column) -> Column:
                return F.struct(
                    fingerprint.alias("fingerprint"),
                    F.lit(name).alias("layout"),
                    turns.alias("turns"),
                )

            branches = (
                F.when(
                    fingerprint.isin(*layout.fingerprints()),
                    build_result(
                        layout.name,
                        F.concat(*(part.turns(record) for part in layout.parts)),
                    ),
                )
                for layout in layouts
            )
            return F.coalesce(*branches, build_result(None, F.lit(None)))

        paths = F.array_intersect(
            extract_field_paths(record, max_depth), F.lit(known_paths)
        )
        return let(F.sha2(F.array_join(F.sort_array(paths), " "), 256), match_layout)

    return let(variant, normalize)


def records_from_rows(
    turns_df: DataFrame, turns_per_record: int = MAX_TURNS_PER_RECORD
) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into a variant ``record`` per id and ``part``.

    Long conversations are split into parts by turn number, so no task has to collect one in full. Rows with a null
    turn number form a null part, which comes last. Ties are broken by role and text, and duplicates are kept. A null
    role or text becomes an empty string, and rows with a null ``conv_id`` form a single conversation.
    """
    part = F.floor(F.col("turn") / turns_per_record).alias("part")
    message = F.struct(
        clean_text("role").alias("role"), clean_text().alias("text")
    ).alias("said")
    turns = F.sort_array(F.collect_list(F.struct("turn", "said"))).said
    grouped = turns_df.select("conv_id", "turn", part, message).groupBy(
        "conv_id", "part"
    )
    return grouped.agg(
        F.to_variant_object(F.struct(turns.alias("turns"))).alias("record")
    )
