"""Time series forecaster with a single hidden layer of spiking neurons."""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa

from modelyard.models.descent import minimize, window_objective
from modelyard.models.networks import DenseNetwork
from modelyard.operators.timeseries import WINDOW_LENGTH, LagWindows

NUM_NEURONS = 50
SPIKE_THRESHOLD = 1.0
MAX_EPOCHS = 50
# Input weights are initialized to decay exponentially by this factor per lag.
INITIAL_DECAY = 0.3
# Steepness at the threshold of the smooth surrogate that approximates the spike function during training.
SURROGATE_GRADIENT_SLOPE = 50.0
# Early stopping: stop when the relative loss improvement over the last PATIENCE epochs is below TOLERANCE.
PATIENCE, TOLERANCE = 5, 0.001


@dataclass(frozen=True)
class SpikingForecaster:
    """A spiking network whose neurons fire when their current exceeds 1. No state is kept between windows.

    The first layer of ``network`` computes the currents, and the second maps the spikes to the output.
    """

    network: DenseNetwork

    FIELDS = "output double, n_spikes int, spikes string"

    @classmethod
    def level_detector(
        cls, window_length: int = WINDOW_LENGTH, num_neurons: int = NUM_NEURONS
    ) -> "SpikingForecaster":
        """Create an untrained forecaster that represents the price level with thermometer encoding.

        Each neuron receives a recency-weighted mean of the inputs with a small per-neuron perturbation, and
        fires at a higher level than the previous neuron.
        """
        step = np.arange(1, window_length + 1)[:, None]
        neuron = np.arange(1, num_neurons + 1)
        hidden = (
            step / step.sum() + np.sin(step * neuron) / 100,
            SPIKE_THRESHOLD + 0.5 / num_neurons - neuron / num_neurons,
        )
        readout = (
            (1 / num_neurons + np.cos(neuron) / 1000)[:, None],
            0.5 / num_neurons,
        )
        return cls(DenseNetwork.from_layers([hidden, readout]))

    @classmethod
    def fit(
        cls,
        windows: LagWindows,
        max_epochs: int = MAX_EPOCHS,
        tolerance: float = TOLERANCE,
    ) -> tuple["SpikingForecaster", list[float]]:
        """Train one network on the training windows of all series. Return the model and the loss after each epoch."""
        network = cls.level_detector(windows.length).network
        losses = []
        layer_sizes, (hidden_weights, _) = network.sizes, network.layers[0]
        hidden_weights[::-1] = (1 - INITIAL_DECAY) * INITIAL_DECAY ** np.arange(
            windows.length
        )[:, None]

        def loss_fn(weights: np.ndarray, batch: np.ndarray) -> tuple[float, np.ndarray]:
            return cls(DenseNetwork(layer_sizes, weights)).loss_and_gradient(batch)

        objective = window_objective(windows, loss_fn)
        for result in islice(
            minimize(objective, network.weights), max_epochs if objective else 0
        ):
            network = DenseNetwork(layer_sizes, result.weights)
            losses = [*losses, result.loss]
            if (
                len(losses) > PATIENCE
                and losses[-1] >= (1 - tolerance) * losses[-PATIENCE - 1]
            ):
                break
        return cls(network), losses

    def _run(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (hidden_weights, hidden_bias), (output_weights, output_bias) = (
            self.network.layers
        )
        currents = np.ascontiguousarray(inputs) @ hidden_weights + hidden_bias
        spikes = currents > SPIKE_THRESHOLD
        return currents, spikes, spikes @ output_weights + output_bias

    def loss_and_gradient(self, windows: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean squared error and its gradient, using an arctangent surrogate for the spike function."""
        (hidden_weights, hidden_bias), (output_weights, output_bias) = (
            self.network.layers
        )
        inputs = np.ascontiguousarray(windows[:, :-1])
        currents = inputs @ hidden_weights
        currents += hidden_bias
        spikes = (currents > SPIKE_THRESHOLD).astype(currents.dtype)
        errors = spikes @ output_weights + output_bias - windows[:, -1:]
        output_grad = 2 * errors / len(inputs)

        # Overwrite the currents in place with their gradients. Per-neuron scales are applied after summing over windows.
        currents -= SPIKE_THRESHOLD
        currents *= currents
        currents += SURROGATE_GRADIENT_SLOPE**-2
        np.divide(output_grad, currents, out=currents)
        scales = output_weights.T / (np.pi * SURROGATE_GRADIENT_SLOPE)
        grads = (
            inputs.T @ currents * scales,
            currents.sum(axis=0) * scales,
            spikes.T @ output_grad,
            output_grad.sum(),
        )
        return float(np.vdot(errors, errors)) / len(errors), np.concatenate(
            grads, axis=None
        )

    def __call__(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        _, spikes, outputs = self._run(inputs)
        bit_strings = (spikes + np.uint8(ord("0"))).view(f"S{spikes.shape[1]}").ravel()
        return {
            "output": outputs.ravel(),
            "n_spikes": spikes.sum(axis=1, dtype=np.int32),
            "spikes": pa.array(bit_strings).cast(pa.string()),
        }
