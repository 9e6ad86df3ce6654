"""Render canonical chat turns as training text with a loss mask, and parse them back, using native Spark functions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.llm.chat_layouts import LAYOUTS, ChatLayout, normalize_record
from quakehouse.llm.corpus import let

_ESCAPE_CHAR = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    r"""Renders each turn as ``start``, the role, ``separator``, the text and ``end``.

    Within a role or text, a backslash is escaped as ``\0`` and the three markers as ``\1`` to ``\3``. This prevents
    marker injection and keeps rendering reversible. The loss mask covers the text of turns from ``loss_roles``.
    """

    start: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"
    loss_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        markers = self._controls[1:]
        if (
            any(marker.startswith(other) for marker, other in permutations(markers, 2))
            or any(marker[0] in other[1:] for marker in markers for other in markers)
            or set("".join(markers)) & set(f"{_ESCAPE_CHAR}0123")
        ):
            raise ValueError(
                "Markers must not overlap each other or themselves, nor hold a backslash or 0 to 3"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return _ESCAPE_CHAR, self.start, self.separator, self.end

    def escape(self, text: Column) -> Column:
        for index, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{_ESCAPE_CHAR}{index}"))
        return text

    def unescape(self, text: Column) -> Column:
        for index, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{_ESCAPE_CHAR}{index}"), F.lit(control))
        return text

    def render(self, turns: Column) -> Column:
        """Render turns as ``formatted`` text and ``loss_spans``, given as ``[start, end)`` code point offsets."""

        def render_turn(turn: Column) -> Column:
            header = F.concat(
                F.lit(self.start), self.escape(turn.role), F.lit(self.separator)
            )
            is_loss_role = turn.role.isin(*self.loss_roles)
            return F.struct(
                header.alias("head"),
                self.escape(turn.text).alias("body"),
                is_loss_role.alias("learnt"),
            )

        def build_state(position: Column, spans: Column) -> Column:
            return F.struct(position.alias("position"), spans.alias("spans"))

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.position + F.length(turn.head)
            end = start + F.length(turn.body)
            extended_spans = F.concat(
                acc.spans, F.array(F.struct(start.alias("start"), end.alias("end")))
            )
            return build_state(
                end + len(self.end),
                F.when(turn.learnt, extended_spans).otherwise(acc.spans),
            )

        def build_output(rendered: Column) -> Column:
            text = F.array_join(
                F.transform(
                    rendered,
                    lambda turn: F.concat(turn.head, turn.body, F.lit(self.end)),
                ),
                "",
            )
            initial_state = build_state(
                F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
            )
            return F.struct(
                text.alias("formatted"),
                F.aggregate(rendered, initial_state, accumulate_spans).spans.alias(
                    "loss_spans"
                ),
            )

        return let(F.transform(turns, render_turn), build_output)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the original turns."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.start) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(F.get(parts, 1)).alias("text"),
            )

        segments = F.array_remove(F.split(formatted, re.escape(self.end)), "")
        return F.transform(
            segments,
            lambda segment: let(
                F.split(segment, re.escape(self.separator), 2), parse_turn
            ),
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated without separators."""
        span_texts = F.transform(
            spans,
            lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_chats(
    records_df: DataFrame,
    record_col: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Replace the record column with ``fingerprint``, ``layout``, ``formatted`` and ``loss_spans`` columns.

    Records may be variants or JSON strings. Runs in a single pass without a shuffle and never truncates text. All rows
    are kept, including duplicates. If the layout is unknown or Spark cannot parse the JSON (including JSON with a
    string of over 20 million characters), every output except ``fingerprint`` is null. Other columns are passed
    through unless their names collide with the four output columns.
    """

    def format_chat(chat: Column) -> Column:
        return let(
            template.render(chat.turns),
            lambda rendered: F.struct(
                *(chat[name].alias(name) for name in ("fingerprint", "layout")),
                *(rendered[name].alias(name) for name in ("formatted", "loss_spans")),
            ),
        )

    passthrough_cols = records_df.drop(
        record_col, "fingerprint", "layout", "formatted", "loss_spans"
    ).columns
    record = (
        F.col(record_col)
        if dict(records_df.dtypes)[record_col] == "variant"
        else F.try_parse_json(record_col)
    )
    chat = let(normalize_record(record, layouts), format_chat)
    return records_df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols),
        F.inline(F.array(chat)),
    )
