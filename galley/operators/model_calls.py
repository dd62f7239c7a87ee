"""Batched text model inference in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from galley.sources.text_models import Refusal

TextModel = Callable[[Sequence[str]], Sequence[str | Refusal | None]]


def query_model(
    prompt: Column, model_factory: Callable[[], TextModel], prompts_per_call: int = 256
) -> Column:
    """Return a struct of the model's raw `reply` or `refusal` reason for each prompt. Null prompts are not sent.

    `model_factory` runs once per task, so it may load weights or open connections. A retried task repeats its calls.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = model_factory()
        for batch in batches:
            prompts = batch.to_pylist()
            results = [(None, None)] * len(prompts)
            non_null_indices = [i for i, text in enumerate(prompts) if text is not None]
            for start in range(0, len(non_null_indices), prompts_per_call):
                chunk_indices = non_null_indices[start : start + prompts_per_call]
                for i, reply in zip(
                    chunk_indices,
                    model([prompts[i] for i in chunk_indices]),
                    strict=True,
                ):
                    results[i] = (
                        (None, reply.reason)
                        if isinstance(reply, Refusal)
                        else (reply, None)
                    )
            yield pa.array(
                results, pa.struct({"reply": pa.string(), "refusal": pa.string()})
            )

    # The optimizer may inline a deterministic UDF into a filter, which would double the model calls.
    return arrow_udf(
        predict_batches, "struct<reply: string, refusal: string>"
    ).asNondeterministic()(prompt)
