"""Applying a trained recurrent network whose weights are given as a table.

The network has recurrent layers with hyperbolic-tangent units, one on top of the other, and a linear
output unit that reads the last layer after the window's last step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

OUTPUT = "output"


class Layer(NamedTuple):
    """Weights from the layer below and from the layer's own last step, as (from, to), and biases."""

    inward: np.ndarray
    state: np.ndarray
    bias: np.ndarray


def read_network(weights: DataFrame) -> list[Layer]:
    """Layers in the order of their names, the output layer last.

    ``weights`` holds one row per connection: layer, kind (``input``, ``state`` or ``bias``),
    from_unit, to_unit and weight.  Missing connections weigh nothing.
    """
    rows = weights.select("layer", "kind", "from_unit", "to_unit", "weight").toPandas()
    names = sorted(rows["layer"].unique(), key=lambda name: (name == OUTPUT, name))
    layers = []
    for name in names:
        own = rows[rows["layer"] == name]
        units = int(own["to_unit"].max()) + 1
        inputs = own.loc[own["kind"] == "input", "from_unit"]
        found = {"input": np.zeros((int(inputs.max()) + 1, units)), "state": np.zeros((units, units)), "bias": np.zeros((1, units))}
        for kind, part in own.groupby("kind"):
            found[kind][part["from_unit"].to_numpy(), part["to_unit"].to_numpy()] = part["weight"].to_numpy()
        layers.append(Layer(found["input"], found["state"], found["bias"][0]))
    return layers


def score_steps(layers: list[Layer], steps: np.ndarray, length: int) -> np.ndarray:
    """Output for every window of ``length`` consecutive rows of ``steps`` but the last one."""
    *recurrent, output = layers
    windows = len(steps) - length
    # What a step sends into the first layer is the same in all windows that hold it.
    first = steps @ recurrent[0].inward + recurrent[0].bias
    states = [np.zeros((windows, len(layer.bias))) for layer in recurrent]
    for t in range(length):
        below = None
        for k, layer in enumerate(recurrent):
            sent = first[t:t + windows] if below is None else below @ layer.inward + layer.bias
            below = states[k] = np.tanh(sent + states[k] @ layer.state)
    return (states[-1] @ output.inward + output.bias)[:, 0]
