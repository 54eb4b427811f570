"""Convolutional discriminator that classifies digit images as real or generated using supplied weights."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.functions.images import IMAGE_SIZE
from modelyard.models.networks import DenseNetwork, sigmoid, sine_weights

# Weight shape of each layer: (output channels, input channels, kernel height, kernel width).
KERNEL_SHAPES = ((10, 1, 5, 5), (20, 10, 5, 5))
HEAD_SHAPES = ((50, 320), (1, 50))
IMAGES_PER_STEP = 32


@dataclass(frozen=True)
class ConvolutionalDiscriminator:
    """A CNN of ``stages`` (kernels and biases), each followed by 2x2 max pooling and ReLU, and a dense ``head``."""

    stages: Sequence[tuple[np.ndarray, np.ndarray | float]]
    head: DenseNetwork

    @classmethod
    def untrained(cls, gain: float = 2.0) -> "ConvolutionalDiscriminator":
        """Create a discriminator with sine-initialized weights and zero biases."""

        def init_weights(shape: tuple[int, ...]) -> np.ndarray:
            return sine_weights(shape, gain, fan_in=np.prod(shape[1:]))

        head = DenseNetwork.from_layers(
            [(init_weights(shape).T, 0.0) for shape in HEAD_SHAPES]
        )
        return cls([(init_weights(shape), 0.0) for shape in KERNEL_SHAPES], head)

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        """Return the probability that each row of normalized pixels is a real image."""
        batches = np.array_split(pixels, -(-len(pixels) // IMAGES_PER_STEP))
        return sigmoid(
            self.head(np.concatenate([self._features(batch) for batch in batches]))
        )

    def _features(self, pixels: np.ndarray) -> np.ndarray:
        feature_maps = pixels.reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 1)
        for kernels, bias in self.stages:
            patches = sliding_window_view(feature_maps, kernels.shape[2:], axis=(1, 2))
            feature_maps = (
                np.tensordot(patches, kernels, axes=((3, 4, 5), (1, 2, 3))) + bias
            )
            feature_maps = np.maximum(feature_maps[:, ::2], feature_maps[:, 1::2])
            feature_maps = np.maximum(
                feature_maps[:, :, ::2], feature_maps[:, :, 1::2]
            ).clip(min=0)
        return feature_maps.transpose(0, 3, 1, 2).reshape(len(pixels), -1)
