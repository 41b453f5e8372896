"""Chat and plain prompt templates. The question is always inserted verbatim."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct

# `chat` has a system prompt and one user message; `plain` is a single string.
PromptStyle = Literal["chat", "plain"]

# Model instructions and the token limit for chat responses.
CHAT_SYSTEM_PROMPT = "You are a helpful customer support assistant. Answer questions clearly and concisely."
PLAIN_PROMPT_PREFIX = "You are a helpful customer support assistant. Answer clearly and concisely.\n\nQuestion: "
CHAT_MAX_TOKENS = 1024


def prompt_columns(question: Column, style: PromptStyle) -> list[Column]:
    """Return the `system_text`, `user_text` and `max_tokens` columns. A null question gives a null `user_text`."""
    system_text, user_text, max_tokens = {
        "chat": (CHAT_SYSTEM_PROMPT, question, CHAT_MAX_TOKENS),
        "plain": (None, concat(lit(PLAIN_PROMPT_PREFIX), question), None),
    }[style]
    return [
        lit(system_text).cast("string").alias("system_text"),
        user_text.alias("user_text"),
        lit(max_tokens).cast("int").alias("max_tokens"),
    ]


def build_prompts(questions: DataFrame) -> DataFrame:
    """Build one prompt row per `request_id` and `style`."""
    question = col("question")
    prompt_structs = [
        struct(lit(style).alias("style"), *prompt_columns(question, style))
        for style in get_args(PromptStyle)
    ]
    return questions.select("request_id", inline(array(prompt_structs)))
