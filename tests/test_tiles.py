"""Round-trip tests that decode vector tiles and compare them with the input parcels."""

import math
from collections import defaultdict

import numpy as np
import pytest
from escheat.operators.tiling import build_tile_pyramid
from tests import shapes
from tests.shapes import polygon, square


def decode_varints(stream):
    number = shift = 0
    for byte in stream:
        number = number | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield number
            number = shift = 0


def message(content):
    stream, fields = iter(content), defaultdict(list)
    for key in decode_varints(stream):
        value = next(decode_varints(stream))
        fields[key >> 3].append(
            bytes(next(stream) for _ in range(value)) if key & 7 == 2 else value
        )
    return fields


def signed(number):
    return (number >> 1) ^ -(number & 1)


def paths(packed_geometry):
    varints = decode_varints(packed_geometry)
    x = 0
    y = 0
    decoded_paths = []
    for command_integer in varints:
        command = command_integer & 7
        count = command_integer >> 3
        if command == 7:
            decoded_paths[-1].append(decoded_paths[-1][0])
            continue
        if command == 1:
            decoded_paths.append([])
        for _ in range(count):
            x = x + signed(next(varints))
            y = y + signed(next(varints))
            decoded_paths[-1].append((x, y))
    return decoded_paths


def features(row):
    """Decode a tile and yield the properties and geometry paths of each feature."""
    [layer] = map(message, message(row.tile)[3])
    assert (layer[15], layer[1], layer[5], len(layer[2])) == (
        [2],
        [row.layer.encode()],
        [4096],
        row.n_features,
    )
    decoders = {1: bytes.decode, 6: signed, 7: bool}
    values = [
        decoders[value_type](value)
        for entry in layer[4]
        for value_type, [value] in message(entry).items()
    ]
    for feature in map(message, layer[2]):
        assert feature[3] == [{"overview": 1, "parcels": 3}[row.layer]]
        tags = list(decode_varints(feature[2][0]))
        yield {
            layer[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2])
        }, paths(feature[4][0])


def clipped_area(ring):
    densified_ring = np.concatenate(
        [np.linspace(start, end, 200) for start, end in zip(ring, ring[1:])]
    )
    return shapes.signed_area(np.clip(densified_ring, 0, 4096).tolist())


def test_skewed_tile_key_produces_single_tile_with_all_parcels(spark):
    rows = [(f"P{i}", -i, False, polygon(square(0, 0, 0.2))) for i in range(25_000)]
    parcels_df = spark.createDataFrame(
        rows, "id_par string, contenance long, deces_ancien boolean, geom binary"
    )
    [tile] = (
        build_tile_pyramid(parcels_df, parcels_df.columns[:3], 13, 13)
        .filter("zoom = 13")
        .collect()
    )
    assert sorted(
        tuple(properties.values()) for properties, _ in features(tile)
    ) == sorted(row[:3] for row in rows)
