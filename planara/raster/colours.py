"""Colour mapping and alpha compositing for pixel tables. Colours are ``argb`` values: four bytes packed in a bigint."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from planara.functions.literals import Sql
from planara.plans.staging import stage_measured

# A colour ramp maps a shade from 0 to 255 to a colour.
Ramp = Callable[[Sql], Sql]

_CHANNEL_SHIFTS = {"alpha": 24, "red": 16, "green": 8, "blue": 0}


def argb(**channels: Sql | int) -> Sql:
    """Pack the ``alpha``, ``red``, ``green`` and ``blue`` channels, each from 0 to 255, into a colour."""
    return " + ".join(
        f"bigint({channels[name]}) * {1 << shift}"
        for name, shift in _CHANNEL_SHIFTS.items()
    )


def _channel(colour: Sql, name: str) -> Sql:
    return f"(shiftright({colour}, {_CHANNEL_SHIFTS[name]}) & 255)"


@dataclass(frozen=True)
class ChannelRamp:
    """A colour ramp that sets one channel of a base colour to the shade, or to ``255 - shade`` if ``inverse``."""

    channel: Literal["red", "green", "blue"]
    inverse: bool = True
    red: int = 255
    green: int = 255
    blue: int = 255
    alpha: int = 255

    def __post_init__(self) -> None:
        if not all(0 <= getattr(self, name) <= 255 for name in _CHANNEL_SHIFTS):
            raise ValueError(f"{self} has a value outside 0 to 255")

    def at_full_shade(self) -> dict[str, int]:
        """Return the four channel values at the maximum shade."""
        return {name: getattr(self, name) for name in _CHANNEL_SHIFTS} | {
            self.channel: 0 if self.inverse else 255
        }

    def __call__(self, shade: Sql) -> Sql:
        return argb(
            **self.at_full_shade()
            | {self.channel: f"255 - {shade}" if self.inverse else shade}
        )


def heat_ramp(shade: Sql) -> Sql:
    """Map a shade to a gradient from translucent blue through cyan, green and yellow to opaque red."""

    def clamp_to_byte(value: Sql) -> Sql:
        return f"least(greatest({value}, 0), 255)"

    return argb(
        alpha=clamp_to_byte(f"128 + 4 * {shade}"),
        red=clamp_to_byte(f"4 * {shade} - 510"),
        green=clamp_to_byte(f"least(4 * {shade}, 1020 - 4 * {shade})"),
        blue=clamp_to_byte(f"510 - 4 * {shade}"),
    )


def colourize(pixels: DataFrame, ramp: Ramp, value: str = "weight") -> DataFrame:
    """Add ``shade`` and ``argb`` columns, scaling the positive values so that the maximum has a shade of 255.

    The pixels are staged while the maximum is computed, so multiple outputs can reuse a single rendering.
    """
    pixels, metrics = stage_measured(pixels, peak=f"max({value})")
    max_value = metrics["peak"] or 1
    max_shade = "255L" if 255 * max_value < 2**63 else "255BD"
    shaded = pixels.selectExpr(
        "*", f"int({max_shade} * {value} div {max_value}) AS shade"
    )
    return shaded.selectExpr("*", f"{ramp('shade')} AS argb")


def overlay(front: DataFrame, back: DataFrame) -> DataFrame:
    """Alpha-composite the ``front`` image over the ``back`` image.

    ``layers`` records whether a pixel is in the ``front``, the ``back`` or ``both``. Other columns pass through.
    """
    front_weight = f"{_channel('front', 'alpha')} * 255"
    back_weight = f"{_channel('back', 'alpha')} * (255 - {_channel('front', 'alpha')})"
    blended = {
        name: f"({front_weight} * {_channel('front', name)} + {back_weight} * {_channel('back', name)})"
        f" div greatest({front_weight} + {back_weight}, 1)"
        for name in ("red", "green", "blue")
    }
    joined = front.withColumnRenamed("argb", "front").join(
        back.withColumnRenamed("argb", "back"), ["px", "py"], "full"
    )
    return joined.selectExpr(
        "* EXCEPT (front, back)",
        "CASE WHEN back IS NULL THEN 'front' WHEN front IS NULL THEN 'back' ELSE 'both' END AS layers",
        f"coalesce({argb(alpha=f'({front_weight} + {back_weight}) div 255', **blended)}, front, back) AS argb",
    )
