"""Conversations as training text, built from Spark's own expressions only.

A turn's content is a list of typed parts.  Each kind of part has its own
visit: text is escaped, and an image, audio or document part becomes a
numbered placeholder, a reference to the attachment and the number of model
tokens the placeholder stands for.  A conversation becomes an ordered list of
pieces, each inside or outside the loss mask; joined, the pieces are the
formatted text::

    <|im_start|>user
    What is on <|image:0|>?<|im_end|>
    <|im_start|>assistant
    A harbour.<|im_end|>

Text cannot forge a control string: every ``<|`` in it gets a backslash in
between, and one more if there are some already, so taking one away restores
the text exactly.  Line feeds in a role are written as ``<|n|>``, which no
escaped role can contain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, FEED = "<|im_start|>", "<|im_end|>", "<|n|>"

#: A typed part.  ``size`` is the pixel width and height of an image, the
#: seconds of audio (first entry) or the pages of a document (first entry).
PART = "struct<kind: string, text: string, uri: string, size: array<double>>"

# Model tokens of a placeholder: one per image patch of 28 by 28 pixels, 25
# per second of audio, 256 per document page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 256


def escape(text: Column) -> Column:
    """Break up every control-string opening in ``text``, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's plain text as its only part."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("array<double>").alias("size")))


def _measure(part: Column, at: int) -> Column:
    return F.coalesce(F.get(part["size"], F.lit(at)), F.lit(0.0))


def _expanded(part: Column) -> Column:
    """Model tokens that an attachment's placeholder stands for; at least one."""
    patches = F.ceil(_measure(part, 0) / PATCH) * F.ceil(_measure(part, 1) / PATCH)
    tokens = (F.when(part["kind"] == "image", patches)
              .when(part["kind"] == "audio", F.ceil(_measure(part, 0) * PER_SECOND))
              .otherwise(F.ceil(_measure(part, 0)) * PER_PAGE))
    return F.greatest(tokens.cast("long"), F.lit(1).cast("long"))


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def format_chats(df: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 parts_column: str = "parts", learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: (id, pieces, attachments).

    ``parts_column`` is an array of `PART`.  ``pieces`` is an ordered array of
    (text, loss); ``loss`` marks what ``learn_role`` says.  ``attachments``
    lists (number, kind, uri, tokens) in the order of their placeholders,
    which count on through the conversation.  A null role, text or list of
    parts is empty; kinds other than image, audio and document are text.
    Turns go by number, nulls first; turns with equal numbers, repeated rows
    among them, all stay, ordered by role and then content.  Rows without an
    id form one conversation.  Other columns of ``df`` take no part.
    """
    col = lambda name: F.col(f"`{name}`")
    role = F.coalesce(col(role_column), F.lit(""))
    turns = df.select(col(id_column).alias("id"), col(turn_column).alias("turn"), role.alias("role"),
                      F.coalesce(col(parts_column), F.array().cast(f"array<{PART}>")).alias("parts"))
    turns = turns.withColumn("held", F.filter("parts", lambda p: ~F.coalesce(
        p["kind"].isin("image", "audio", "document"), F.lit(False)) == F.lit(False)))
    # Placeholders are numbered through the conversation.
    earlier = (Window.partitionBy("id").orderBy("turn", "role", "parts")
               .rowsBetween(Window.unboundedPreceding, -1))
    turns = turns.withColumn("before", F.coalesce(F.sum(F.size("held")).over(earlier), F.lit(0)).cast("int"))

    attachments = F.transform("held", lambda p, k: F.struct(
        (F.col("before") + k).alias("number"), p["kind"].alias("kind"), p["uri"].alias("uri"),
        _expanded(p).alias("tokens")))
    # Neighbouring texts are escaped as one, or a control string could be put together from them.
    said = lambda p: F.coalesce(p["text"], F.lit(""))
    plain = escape(F.array_join(F.transform("parts", said), ""))

    def visit(done: Column, p: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), p["kind"], F.lit(":"), done["number"].cast("string"), F.lit("|>"))
        held = F.coalesce(p["kind"].isin("image", "audio", "document"), F.lit(False))
        return F.when(held, F.struct(
            F.concat(done["written"], escape(done["open"]), placeholder).alias("written"), F.lit("").alias("open"),
            (done["number"] + 1).alias("number"))).otherwise(F.struct(
                done["written"].alias("written"), F.concat(done["open"], said(p)).alias("open"), done["number"].alias("number")))

    start = F.struct(F.lit("").alias("written"), F.lit("").alias("open"), F.col("before").alias("number"))
    mixed = F.aggregate("parts", start, visit, lambda done: F.concat(done["written"], escape(done["open"])))
    written_role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(FEED))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    turns = turns.select(
        "id", "turn", "before", F.col("role"), attachments.alias("attachments"),
        F.when(F.size("held") == 0, plain).otherwise(mixed).alias("content"), written_role.alias("written"))
    pieces = F.array(piece(F.concat(F.lit(START), F.col("written"), F.lit("\n")), no),
                     piece(F.col("content"), F.col("role") == learn_role),
                     piece(F.lit(END + "\n"), no))
    ordered = turns.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", "before", "content", pieces.alias("pieces"), "attachments"))).alias("turns"))
    return ordered.select("id", F.flatten(F.col("turns.pieces")).alias("pieces"),
                          F.flatten(F.col("turns.attachments")).alias("attachments"))


def formatted(pieces: Column) -> Column:
    """The pieces as one text."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned(pieces: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape_each(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: p["text"]))


def unescape_each(texts: Column) -> Column:
    """Texts unescaped one by one and joined; joining first could form an escape across two."""
    return F.array_join(F.transform(texts, unescape), "")


def read_turns(text: Column) -> Column:
    """Turns of a formatted text, as an array of (role, text)."""
    marked = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(t: Column) -> Column:
        feed = F.instr(t, "\n")
        end = F.length(t) - feed - len(END) - 1
        return F.struct(unescape(F.replace(F.substr(t, F.lit(1), feed - 1), F.lit(FEED), F.lit("\n"))).alias("role"),
                        unescape(F.substr(t, feed + 1, end)).alias("text"))

    return F.transform(marked, turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests that show a formatted conversation can be read back whole.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn as
    parsed from the formatted text; ``loss_sha256`` the learned text.
    """
    read = chats.select("id", formatted(F.col("pieces")).alias("text"), learned(F.col("pieces")).alias("loss"))
    read = read.select("id", "loss", F.length("text").cast("long").alias("formatted_chars"),
                       read_turns(F.col("text")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
