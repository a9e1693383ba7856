import os
import struct
import zlib

import numpy as np
import pytest
from quarry.plans.images import image_folder_load, uploaded_image_features
from quarry.sources.image_folder import read_image_folder
from table_checks import sf_dir

_COLOR = {1: 0, 2: 4, 3: 2, 4: 6}


def _png(img, filters=(0,), depth=8, interlace=0):
    """Encodes an (h, w, channels) image, each row with the next filter type (made up for the test)."""
    h, w, c = img.shape
    samples = img.astype(np.int64)
    if depth == 16:
        # High byte is the pixel, low byte is noise the decoder must drop.
        samples = (samples * 256 + (samples * 7 + 3) % 256)
        flat = np.stack([samples >> 8, samples & 255], axis=-1).reshape(h, w * c * 2)
    else:
        flat = samples.reshape(h, w * c)
    bpp = c * depth // 8
    raw = bytearray()
    prev = np.zeros(flat.shape[1], dtype=np.int64)
    for y in range(h):
        row = flat[y]
        ft = filters[y % len(filters)]
        left = np.r_[np.zeros(bpp, dtype=np.int64), row[:-bpp]]
        ul = np.r_[np.zeros(bpp, dtype=np.int64), prev[:-bpp]]
        if ft == 0:
            enc = row
        elif ft == 1:
            enc = row - left
        elif ft == 2:
            enc = row - prev
        elif ft == 3:
            enc = row - (left + prev) // 2
        else:
            p = left + prev - ul
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - ul)
            enc = row - np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
        raw += bytes([ft]) + bytes((enc % 256).astype(np.uint8))
        prev = row

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, depth, _COLOR[c], 0, 0, interlace)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header)
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


def _image(seed, h, w, c):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, c)).astype(np.uint8)


def test_stored_files_as_features(spark):
    rows = {r.path: r for r in uploaded_image_features(spark, sf_dir("odd")).collect()}
    loaded = image_folder_load(spark, sf_dir("odd")).collect()
    assert len(rows) == len(loaded) > 0 and 0 < sum(r.ok for r in rows.values()) < len(rows)
    for image in loaded:
        row = rows["photos/" + image.image_path]
        assert row.ok == image.decoded and (row.height, row.width) == (image.height, image.width)
        if row.ok:
            rgb = np.frombuffer(image.data, np.uint8).reshape(-1, 3)
            assert np.allclose(row.pixels, rgb @ [0.299, 0.587, 0.114] / 255, atol=1 / 255)
        else:
            assert row.pixels is None


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.fixture()
def folder(tmp_path):
    root = str(tmp_path / "images")
    expected = {
        "cat/a.png": _image(10, 8, 8, 3),
        "cat/b.png": _image(11, 4, 9, 3),
        "dog/c.png": _image(12, 6, 5, 3),
        "odd name+x/e.png": _image(13, 2, 2, 3),
    }
    for rel, img in expected.items():
        _write(f"{root}/{rel}", _png(img, [0, 1, 2, 3, 4]))
    rgba = _image(14, 3, 3, 4)
    _write(f"{root}/cat/rgba.png", _png(rgba, [4]))
    expected["cat/rgba.png"] = rgba[:, :, :3]
    gray = _image(15, 5, 4, 1)
    _write(f"{root}/dog/gray.png", _png(gray, [2]))
    expected["dog/gray.png"] = np.repeat(gray, 3, axis=2)
    _write(f"{root}/dog/broken.png", _png(_image(16, 4, 4, 3))[:40])
    _write(f"{root}/dog/empty.png", b"")
    _write(f"{root}/top.png", _png(_image(17, 2, 2, 3)))
    _write(f"{root}/dog/deeper/f.png", _png(_image(18, 2, 2, 3)))
    _write(f"{root}/dog/notes.txt", b"not an image")
    return root, expected


def test_read_image_folder_round_trip(spark, folder):
    root, expected = folder
    rows = {r.image_path: r for r in read_image_folder(spark, root).collect()}
    # Zero-length files are not listed by the file source; damaged ones are kept.
    assert set(rows) == set(expected) | {"dog/broken.png"}
    classes = sorted({p.split("/")[0] for p in rows})
    for rel, r in rows.items():
        assert r.class_name == rel.split("/")[0]
        assert r.label == classes.index(r.class_name) and r.n_classes == len(classes)
        assert r.path.endswith(rel)
        if rel in expected:
            img = expected[rel]
            assert r.decoded and (r.height, r.width, r.channels) == (img.shape[0], img.shape[1], 3)
            assert r.data == img.tobytes()
        else:
            assert not r.decoded and r.data is None and r.height is None
