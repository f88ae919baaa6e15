"""Column expressions used by the operators (all JVM-side built-ins)."""
from recflow.functions.columns import (cosine, epoch_millis, parse_index,
                                       split_tokens, squared_norm, usable_vector)

__all__ = ["cosine", "epoch_millis", "parse_index", "split_tokens",
           "squared_norm", "usable_vector"]
