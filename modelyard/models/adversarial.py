"""A generative adversarial network (GAN) for digit images (Goodfellow et al., 2014)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.random import default_rng
from pyspark.sql import DataFrame

from modelyard.functions.images import (
    MAX_PIXEL_VALUE,
    PIXEL_STD,
    PIXEL_MEAN,
    NUM_PIXELS,
)
from modelyard.functions.matrices import to_matrix
from modelyard.functions.randomness import DEFAULT_SEED
from modelyard.models.networks import DenseNetwork, sigmoid, split_weights
from modelyard.models.training import SHARDS, Adam, Shards, descend

LATENT_DIM = 100
GENERATOR_SIZES = (LATENT_DIM, 128, 256, NUM_PIXELS)
DISCRIMINATOR_SIZES = (NUM_PIXELS, 128, 50, 1)

EPOCHS = 10
BATCH_SIZE = 16
IMAGES_PER_LOAD = 512
LEARNING_RATE = 0.002
MOMENTUM = 0.5
# Standard deviation of the noise added to all discriminator inputs, so that it cannot classify by sharpness alone
# (Sønderby et al., 2017).
INSTANCE_NOISE = 0.3
# The coverage loss pulls the nearest of this many generated samples toward each real image (Li and Malik, 2018). With
# only the adversarial loss, the generator mode-collapses to one blurred shape within a few hundred steps.
COVERAGE_DRAWS = 128
COVERAGE_WEIGHT = 0.15
# Initialize the generator with a high gain on a few latent dimensions, so that the samples cover its output space.
ACTIVE_NOISE, START_GAIN = 6, 12.0


def _init_generator(images: Shards, rng: np.random.Generator) -> DenseNetwork:
    """Initialize a generator with random weights and an output bias set from the mean image."""
    mean_image = images.sum_batches(
        lambda batch: to_matrix(batch["pixels"]).sum(axis=0)
    ) / (MAX_PIXEL_VALUE * images.row_count)
    generator = DenseNetwork.random(GENERATOR_SIZES, rng)
    mean_image = mean_image.clip(0.02, 0.98)
    generator.layers[0][0][:] *= (
        START_GAIN * (np.arange(LATENT_DIM) < ACTIVE_NOISE)[:, None]
    )
    generator.layers[-1][1][:] = np.log(mean_image / (1 - mean_image))
    return generator


@dataclass(frozen=True)
class AdversarialPair:
    """A dense generator and discriminator. Both output logits: of pixel intensity and of being real, respectively."""

    generator: DenseNetwork
    discriminator: DenseNetwork

    @classmethod
    def train(
        cls,
        images: DataFrame,
        key: str,
        epochs: int = EPOCHS,
        shard_count: int = SHARDS,
        seed: int = DEFAULT_SEED,
    ) -> Iterator[tuple["AdversarialPair", list[float]]]:
        """Train on raw ``pixels``. After each epoch, yield the pair and its generator and discriminator loss."""
        shards = Shards(
            images.select(key, "pixels"), [key], IMAGES_PER_LOAD, shard_count
        )
        rng = default_rng(seed)
        initial_networks = (
            _init_generator(shards, rng),
            DenseNetwork.random(DISCRIMINATOR_SIZES, rng),
        )
        optimizer = Adam(
            np.concatenate(
                [network.weights for network in initial_networks], dtype=np.float32
            ),
            LEARNING_RATE,
            MOMENTUM,
        )

        def train_shard(
            shard: pa.Table, local_optimizer: Adam, rng: np.random.Generator
        ) -> tuple[int, np.ndarray]:
            pair = cls(
                *split_weights(
                    local_optimizer.weights, GENERATOR_SIZES, DISCRIMINATOR_SIZES
                )
            )
            real = to_matrix(shard["pixels"], np.float32) / MAX_PIXEL_VALUE
            return descend(
                real,
                lambda batch: pair._losses_and_gradient(batch, rng),
                local_optimizer,
                BATCH_SIZE,
                rng,
            )

        for epoch in range(epochs):
            losses = shards.train_epoch(train_shard, optimizer, epoch, seed)
            yield cls(
                *split_weights(
                    optimizer.weights.copy(), GENERATOR_SIZES, DISCRIMINATOR_SIZES
                )
            ), losses

    def _losses_and_gradient(
        self, real: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both adversarial losses on a batch of real images, and the concatenated gradients of both networks."""
        noise = rng.standard_normal((COVERAGE_DRAWS, LATENT_DIM), dtype=np.float32)
        instance_noise = INSTANCE_NOISE * rng.standard_normal(
            real.shape, dtype=np.float32
        )
        generator_loss, generator_grad = self.generator_loss(
            noise[: len(real)], instance_noise
        )
        discriminator_loss, discriminator_grad = self.discriminator_loss(
            real + instance_noise, self.draw(noise[: len(real)]) + instance_noise
        )
        coverage_grad = COVERAGE_WEIGHT * self.coverage_loss(noise, real)[1]
        return np.array([generator_loss, discriminator_loss]), np.concatenate(
            [generator_grad + coverage_grad, discriminator_grad]
        )

    def coverage_loss(
        self, noise: np.ndarray, real: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean cross-entropy of real images against their nearest samples, and the generator's gradient."""
        activations = self.generator.forward(noise)
        generated = sigmoid(activations[-1])
        nearest = (np.square(generated).sum(axis=1) - 2 * real @ generated.T).argmin(
            axis=1
        )
        activations = [layer[nearest] for layer in activations]
        loss = np.sum(np.logaddexp(0, activations[-1]) - real * activations[-1]) / len(
            real
        )
        return (
            float(loss),
            self.generator.backward(
                activations, (generated[nearest] - real) / len(real)
            )[0],
        )

    def draw(self, noise: np.ndarray) -> np.ndarray:
        """Generate one image per row of noise, with pixel values from 0 to 1."""
        return sigmoid(self.generator(noise))

    def _cross_entropy(
        self, images: np.ndarray, is_real: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the cross-entropy against ``is_real``, and its gradients w.r.t. the discriminator weights and the images."""
        activations = self.discriminator.forward((images - PIXEL_MEAN) / PIXEL_STD)
        loss = np.mean(
            np.logaddexp(0, np.where(is_real, -activations[-1], activations[-1]))
        )
        weight_grad, input_grad = self.discriminator.backward(
            activations, (sigmoid(activations[-1]) - is_real) / len(images)
        )
        return float(loss), weight_grad, input_grad / PIXEL_STD

    def generator_loss(
        self, noise: np.ndarray, instance_noise: np.ndarray | float = 0.0
    ) -> tuple[float, np.ndarray]:
        """Return the non-saturating generator loss and its gradient w.r.t. the generator weights."""
        activations = self.generator.forward(noise)
        images = sigmoid(activations[-1])
        loss, _, image_grad = self._cross_entropy(
            images + instance_noise, np.ones((len(images), 1), dtype=bool)
        )
        return (
            loss,
            self.generator.backward(activations, image_grad * images * (1 - images))[0],
        )

    def discriminator_loss(
        self, real: np.ndarray, fake: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the mean loss on real and generated images, and its gradient w.r.t. the discriminator weights."""
        is_real = np.arange(len(real) + len(fake))[:, None] < len(real)
        return self._cross_entropy(np.vstack([real, fake]), is_real)[:2]
