"""Audio features: silence trimming, STFT magnitude spectrogram, decibels, peak frequency, mel bands.

A clip is one row holding its samples. Frames are centred, ``N_FFT`` samples long and start every ``HOP``
samples, with zeros beyond both ends of the clip. Slices of raw samples are spread over the cluster, so a
long clip is transformed by many tasks; frames are cut as NumPy views where their slice lands, and one
``rfft`` transforms all frames of a slice. Per-clip reductions (loudest bin, first and last loud frame) are grouped
aggregates with map-side partial results.
"""

from __future__ import annotations

import functools
import io
import wave
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from lakeworks.operators.ordering import surrogate_key

N_FFT = 2048
HOP = 512
N_BINS = N_FFT // 2 + 1
N_MELS = 128
TOP_DB = 80.0
SILENCE_DB = 60.0
AMIN = 1e-5
SLICE_FRAMES = 256


def audio_clips(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/audio_clips.parquet")


def _sample_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    half = N_FFT // 2
    for batch in batches:
        for cid, sr, samples in zip(batch["clip_id"], batch["sr"], batch["samples"]):
            x = np.asarray(() if samples is None else samples)
            n = len(x) // HOP + 1
            for lo in range(0, n, SLICE_FRAMES):
                count = min(SLICE_FRAMES, n - lo)
                part = x[max(0, lo * HOP - half):(lo + count - 1) * HOP + half]
                yield pd.DataFrame({"clip_id": [cid], "sr": [sr], "frame": [lo], "n_frames": [count], "x": [part]})


def sample_slices(clips: DataFrame, partitions: int | None = None) -> DataFrame:
    """``clip_id, sr, frame, n_frames, x``: raw samples of up to 256 frames, spread over ``partitions`` tasks.

    Neighbouring slices share the samples that their frames share, so little more than the clips
    themselves is shuffled. ``frame`` is the first frame of the slice.
    """
    types = dict(clips.dtypes)
    cut = clips.select("clip_id", "sr", "samples").mapInPandas(
        _sample_slices, f"clip_id {types['clip_id']}, sr {types['sr']}, frame int, n_frames int, x {types['samples']}")
    n = partitions or int(clips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut.repartition(n, "clip_id", "frame")


def _frames(first: int, count: int, x: np.ndarray) -> np.ndarray:
    """The centred frames of a slice, one per row, with zeros beyond both ends of the clip."""
    padded = np.zeros((count - 1) * HOP + N_FFT)
    start = max(0, N_FFT // 2 - first * HOP)
    padded[start:start + len(x)] = x
    return np.lib.stride_tricks.sliding_window_view(padded, N_FFT)[::HOP]


def _per_frame(column: str, measure: Callable[[np.ndarray], np.ndarray]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                values = measure(_frames(s.frame, s.n_frames, s.x))
                yield pd.DataFrame({"clip_id": s.clip_id, "sr": s.sr, "frame": np.arange(s.frame, s.frame + s.n_frames), column: list(values)})
    return run


@functools.lru_cache(maxsize=1)
def hann() -> np.ndarray:
    m = np.arange(N_FFT)
    return 0.5 - 0.5 * np.cos(2 * np.pi * m / N_FFT)


def _stack(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col]) if len(col) else np.zeros((0, N_FFT))


def stft_magnitude(x: np.ndarray) -> np.ndarray:
    """|rfft(w · frame)| for every frame, bins 0 … 1024."""
    return np.abs(np.fft.rfft(x * hann(), axis=1))


def root_mean_square(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).mean(axis=1))


def hz_to_mel(f: np.ndarray) -> np.ndarray:
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    lin = 3.0 * f / 200.0
    log = 15.0 + 27.0 * np.log(np.maximum(f, 1e-12) / 1000.0) / np.log(6.4)
    return np.where(f < 1000.0, lin, log)


def mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    lin = 200.0 * m / 3.0
    log = 1000.0 * np.exp((m - 15.0) * np.log(6.4) / 27.0)
    return np.where(m < 15.0, lin, log)


@functools.lru_cache(maxsize=64)
def mel_filters(sr: int, n_mels: int = N_MELS) -> np.ndarray:
    """``n_mels × 1025`` triangular, area-normalised filters over the FFT bin frequencies."""
    edges = mel_to_hz(np.linspace(0.0, hz_to_mel(np.array(sr / 2.0)), n_mels + 2))
    f = np.arange(N_BINS) * sr / N_FFT
    lo, mid, hi = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    up = (f[None, :] - lo) / (mid - lo)
    down = (hi - f[None, :]) / (hi - mid)
    return np.maximum(0.0, np.minimum(up, down)) * (2.0 / (hi - lo))


@pandas_udf(ArrayType(DoubleType()))
def mel_power(mag: pd.Series, sr: pd.Series) -> pd.Series:
    """Mel band powers of each frame: filters of the clip's rate applied to magnitude squared."""
    out = [None] * len(mag)
    power = _stack(mag) ** 2 if len(mag) else np.zeros((0, N_BINS))
    srs = sr.to_numpy()
    for rate in np.unique(srs):
        idx = np.nonzero(srs == rate)[0]
        bands = power[idx] @ mel_filters(int(rate)).T
        for i, row in zip(idx, bands):
            out[i] = row
    return pd.Series(out)


def spectrogram(clips: DataFrame) -> DataFrame:
    types = dict(clips.dtypes)
    return sample_slices(clips).mapInPandas(
        _per_frame("magnitudes", stft_magnitude), f"clip_id {types['clip_id']}, sr {types['sr']}, frame int, magnitudes array<double>")


def decibels(spec: DataFrame, kind: str = "amplitude", col: str = "magnitudes") -> DataFrame:
    """Values in dB relative to the clip's largest value, floored ``TOP_DB`` below its top.

    ``kind`` is ``amplitude`` (20·log10, magnitudes) or ``power`` (10·log10, e.g. mel powers); the
    floor under each value is ``AMIN`` for amplitudes and its square for powers.
    """
    factor, amin = {"amplitude": (20.0, AMIN), "power": (10.0, AMIN * AMIN)}[kind]
    ref = spec.groupBy("clip_id").agg(F.max(F.array_max(col)).alias("__ref"))
    j = spec.join(ref, "clip_id")
    ref_db = factor * F.log10(F.greatest(F.col("__ref"), F.lit(amin)))
    # The largest value itself lies at 0 dB, so the floor is the same for every clip.
    db = F.transform(col, lambda s: F.greatest(factor * F.log10(F.greatest(s, F.lit(amin))) - ref_db, F.lit(-TOP_DB)))
    return j.select("clip_id", "frame", db.alias("db"))


def peak_frequency(spec: DataFrame) -> DataFrame:
    """The loudest (frame, bin) of each clip; the earliest frame among exact ties."""
    per_frame = spec.select("clip_id", "sr", "frame", F.array_max("magnitudes").alias("m"),
                            (F.array_position("magnitudes", F.array_max("magnitudes")) - 1).cast("int").alias("bin"))
    best = F.max(F.struct("m", (-F.col("frame")).alias("neg_frame"), "bin", "sr")).alias("b")
    return per_frame.groupBy("clip_id").agg(best).select(
        "clip_id", (-F.col("b.neg_frame")).cast("int").alias("frame"), F.col("b.bin").alias("bin"),
        (F.col("b.bin") * F.col("b.sr") / F.lit(float(N_FFT))).alias("frequency"),
        F.col("b.m").alias("magnitude"))


def mel_spectrogram(spec: DataFrame) -> DataFrame:
    return spec.select("clip_id", "frame", mel_power("magnitudes", "sr").alias("mel"))


def trim_silence(clips: DataFrame) -> DataFrame:
    """Non-silent span of each clip: frames within ``SILENCE_DB`` of the clip's loudest frame."""
    types = dict(clips.dtypes)
    fr = sample_slices(clips).mapInPandas(
        _per_frame("rms", root_mean_square), f"clip_id {types['clip_id']}, sr {types['sr']}, frame int, rms double").drop("sr")
    top = fr.groupBy("clip_id").agg(F.max("rms").alias("__top"))
    ratio = F.when(F.col("__top") > 0, F.col("rms") / F.col("__top"))
    loud = fr.join(top, "clip_id").withColumn(
        "__loud", F.coalesce((ratio > 0) & (20.0 * F.log10(ratio) > -SILENCE_DB), F.lit(False)))
    span = loud.groupBy("clip_id").agg(F.min(F.when(F.col("__loud"), F.col("frame"))).alias("__first"),
                                       F.max(F.when(F.col("__loud"), F.col("frame"))).alias("__last"))
    lengths = clips.select("clip_id", F.size("samples").cast("bigint").alias("__n"))
    j = lengths.join(span, "clip_id", "left")
    start = F.coalesce(F.col("__first").cast("bigint") * HOP, F.lit(0).cast("bigint"))
    # least() skips nulls, so a clip without a loud frame is handled explicitly.
    end = (F.when(F.col("__last").isNotNull(), F.least(F.col("__n"), (F.col("__last").cast("bigint") + 1) * HOP))
           .otherwise(F.lit(0).cast("bigint")))
    return j.select(F.col("clip_id").cast("bigint").alias("clip_id"), start.alias("start"), end.alias("end"),
                    (end - start).alias("n_samples"))


# ---------------------------------------------------------------- WAV decoding


def _decode_wav(content: bytes) -> tuple[int, np.ndarray]:
    with wave.open(io.BytesIO(content)) as w:
        sr, ch, width, n = w.getframerate(), w.getnchannels(), w.getsampwidth(), w.getnframes()
        raw = w.readframes(n)
    if width == 1:
        data = (np.frombuffer(raw, dtype=np.uint8).astype(np.float32) - 128.0) / 128.0
    elif width == 2:
        data = np.frombuffer(raw, dtype="<i2").astype(np.float32) / 32768.0
    elif width == 3:
        b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        data = (np.where(v >= 1 << 23, v - (1 << 24), v)).astype(np.float32) / float(1 << 23)
    elif width == 4:
        data = np.frombuffer(raw, dtype="<i4").astype(np.float32) / float(1 << 31)
    else:
        raise ValueError(f"unsupported sample width {width}")
    return sr, data.reshape(-1, ch).mean(axis=1, dtype=np.float32)


def _wav_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        srs, samples = [], []
        for content in batch["content"]:
            sr, x = _decode_wav(bytes(content))
            srs.append(sr)
            samples.append(x)
        yield pd.DataFrame({"file_name": batch["path"], "sr": srs, "samples": samples})


def read_wav_folder(spark: SparkSession, path: str) -> DataFrame:
    """``clip_id, file_name, sr, samples`` (mono, float in [−1, 1)) for every ``*.wav`` under ``path``.

    Each file is decoded whole by one task; ``clip_id`` numbers the files 1, 2, … in name order.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wav")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    decoded = files.mapInPandas(_wav_rows, "file_name string, sr bigint, samples array<float>")
    return surrogate_key(decoded, ["file_name"], col="clip_id", start=1).select("clip_id", "file_name", "sr",
                                                                               "samples")


# ---------------------------------------------------------------- named queries


def clip_trim_silence(spark: SparkSession, root: str) -> DataFrame:
    return trim_silence(audio_clips(spark, root))


def clip_spectrogram(spark: SparkSession, root: str) -> DataFrame:
    return spectrogram(audio_clips(spark, root)).select(
        F.col("clip_id").cast("bigint").alias("clip_id"), "frame", "magnitudes")


def clip_decibels(spark: SparkSession, root: str) -> DataFrame:
    return decibels(spectrogram(audio_clips(spark, root))).select(
        F.col("clip_id").cast("bigint").alias("clip_id"), "frame", "db")


def clip_peak_frequency(spark: SparkSession, root: str) -> DataFrame:
    return peak_frequency(spectrogram(audio_clips(spark, root))).select(
        F.col("clip_id").cast("bigint").alias("clip_id"), "frame", "bin", "frequency", "magnitude")


def clip_mel_spectrogram(spark: SparkSession, root: str) -> DataFrame:
    return mel_spectrogram(spectrogram(audio_clips(spark, root))).select(
        F.col("clip_id").cast("bigint").alias("clip_id"), "frame", "mel")


def clip_mel_decibels(spark: SparkSession, root: str) -> DataFrame:
    """Mel band powers in dB relative to the clip's loudest band."""
    return decibels(mel_spectrogram(spectrogram(audio_clips(spark, root))), kind="power", col="mel")
