"""Conversations as training text: windows of whole turns within a token budget.

A turn is written ``<|turn|>role<|text|>text<|end|>`` and a line break. Inside roles and texts a
backslash goes into everything that could read as a control string (``<|`` becomes ``<\\|``,
``<\\|`` becomes ``<\\\\|``), so that the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from videorank.llm.token_counts import count_tokens

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chat_windows(turns: DataFrame, tokenizer_path: str, *, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", budget: int = 1024, history: int = 256, target_role: str = "assistant") -> DataFrame:
    """One row per window: conversation, ``window`` (its order), ``text``, ``new_from`` and ``targets``.

    Each turn is new in exactly one window. Windows after the first begin with the conversation's
    first system turn and the latest turns before them of up to ``history`` tokens together, as far
    as the budget has room for them beside the new turns; that repeated part ends at offset ``new_from``. ``targets`` are the spans (``start``, ``length``, in
    characters) that count for the loss: the texts of new turns of ``target_role``.

    Prefix sums of the turns' tokens cut the conversation: turns that lie between the same two
    multiples of ``budget`` less ``history`` and system turn share a window, and one that crosses a
    multiple has its own. So only a turn that is too long by itself exceeds the budget. Tokens are
    those of the byte-level BPE tokenizer at ``tokenizer_path``, markup included. Turns are ordered by number, then role and text; repeated turns stay, null roles
    and texts are empty, rows without a conversation id form one conversation.
    """
    conversation = F.col(conversation_col)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(conversation.alias("conversation"), F.col(turn_col).alias("number"), role.alias("role"), text.alias("raw"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    rows = rows.withColumns({"piece": F.concat(head, escape(F.col("raw")), F.lit(END)), "head": F.length(head)})
    order = Window.partitionBy("conversation").orderBy("number", "role", "raw")
    rows = rows.withColumns({"chars": F.length("piece"), "order": F.row_number().over(order)}).drop("number", "raw")
    tokens = count_tokens(rows, tokenizer_path, "conversation", "order", text_col="piece").withColumnsRenamed({"conversation": "_conversation", "order": "_order"})
    rows = rows.join(tokens, F.col("conversation").eqNullSafe(F.col("_conversation")) & (F.col("order") == F.col("_order"))).drop("_conversation", "_order")

    place = Window.partitionBy("conversation").orderBy("order")
    before = place.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({name: F.coalesce(F.sum(c).over(before), F.lit(0)) for name, c in (("from", "tokens"), ("at", "chars"))})
    system = F.first(F.when(F.col("role") == "system", F.struct("from", "piece", "tokens")), ignorenulls=True)
    whole = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    size = F.greatest(budget - history - F.coalesce(system.over(whole)["tokens"], F.lit(0)), F.lit(1))
    rows = rows.withColumns({"size": size, "system": system.over(before)})
    rows = rows.withColumns({"start": F.floor(F.col("from") / F.col("size")), "end": F.floor((F.col("from") + F.col("tokens") - 1) / F.col("size"))})
    first = (F.lag("start").over(place).isNull() | (F.lag("start").over(place) != F.col("start")) | (F.lag("end").over(place) != F.col("end")))
    rows = rows.withColumn("first", first)
    recent = F.collect_list(F.struct("from", "piece")).over(Window.partitionBy("conversation").orderBy("from").rangeBetween(-history, -1))
    rows = rows.withColumns({"recent": F.when(F.col("first"), recent), "system": F.when(F.col("first"), F.col("system"))})

    new = F.array_sort(F.collect_list(F.struct("order", "piece", "at", "head", "chars", (F.col("role") == target_role).alias("target"))))
    windows = rows.groupBy("conversation", "start", "end").agg(
        F.min("order").alias("window"), new.alias("new"), F.first("system", ignorenulls=True).alias("system"),
        F.max("recent").alias("recent"), F.min("from").alias("from"), (budget - F.sum("tokens")).alias("room"))
    windows = windows.withColumn("system", F.when(F.col("system")["tokens"] <= F.col("room"), F.col("system")))
    windows = windows.withColumn("room", F.col("room") - F.coalesce(F.col("system")["tokens"], F.lit(0)))
    others = F.filter(F.coalesce("recent", F.array()), lambda t: (
        ~t["from"].eqNullSafe(F.col("system")["from"]) & (F.col("from") - t["from"] <= F.col("room"))))
    repeated = F.concat(F.coalesce(F.col("system")["piece"], F.lit("")), F.array_join(F.transform(others, lambda t: t["piece"]), ""))
    windows = windows.withColumn("repeated", repeated).withColumn("new_from", F.length("repeated"))
    spans = F.transform(F.filter("new", lambda t: t["target"]), lambda t: F.struct(
        (F.col("new_from") + t["at"] - F.col("new")[0]["at"] + t["head"]).cast("int").alias("start"),
        (t["chars"] - t["head"] - len(END)).cast("int").alias("length")))
    return windows.select(F.col("conversation").alias(conversation_col), "window",
                          F.concat("repeated", F.array_join(F.transform("new", lambda t: t["piece"]), "")).alias("text"),
                          "new_from", spans.alias("targets"))


def read_turns(text: Column, new_from: Column) -> Column:
    """The new turns of a window as an array of ``role`` and ``text``, as they were before escaping."""
    turns = F.split(F.substring(text, new_from + 1, F.length(text)), r"<\|turn\|>", -1)
    whole = F.slice(turns, F.lit(2), F.size(turns))

    def parts(turn: Column) -> Column:
        cut = F.instr(turn, TEXT)
        return F.struct(unescape(F.substring(turn, F.lit(1), cut - 1)).alias("role"),
                        unescape(F.substring(turn, cut + len(TEXT), F.length(turn) - cut - len(TEXT) - len(END) + 1)).alias("text"))

    return F.transform(whole, parts)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under the loss mask, as they were before escaping."""
    return F.transform(targets, lambda t: unescape(F.substring(text, t["start"] + 1, t["length"])))


def conversation_digests(windows: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its windows give when read back: counts, lengths and checksums."""
    text = F.col("text")
    said = F.array_join(F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = windows.withColumns({"turns": read_turns(text, F.col("new_from")), "loss": F.array_join(read_targets(text, F.col("targets")), "")})
    read = read.groupBy(conversation_col).agg(
        F.sum(F.size("turns")).cast("long").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("window", said.alias("said"), "loss"))).alias("parts"),
        F.sum(F.length("text")).cast("long").alias("formatted_chars"))
    joined = {name: F.array_join(F.col("parts")[name], "") for name in ("said", "loss")}
    return read.select(conversation_col, "n_turns", F.sha2(joined["said"], 256).alias("turns_sha256"),
                       F.length(joined["loss"]).cast("long").alias("loss_chars"), F.sha2(joined["loss"], 256).alias("loss_sha256"),
                       "formatted_chars")
