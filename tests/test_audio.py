"""Audio features against direct evaluation of their definitions in NumPy, clip by clip."""

from __future__ import annotations

import io
import math
import wave

import numpy as np
import pytest

from lakeworks.plans import audio


def _clips(spark, root):
    return {r.clip_id: (r.sr, np.asarray(r.samples, dtype=np.float64))
            for r in audio.audio_clips(spark, root).collect()}


def _frames(x):
    padded = np.concatenate([np.zeros(1024), x, np.zeros(1024)])
    return np.stack([padded[t * 512: t * 512 + 2048] for t in range(len(x) // 512 + 1)])


def _dft_magnitudes(x):
    m = np.arange(2048)
    w = 0.5 - 0.5 * np.cos(2 * np.pi * m / 2048)
    basis = np.exp(-2j * np.pi * np.outer(np.arange(1025), m) / 2048)
    return np.abs((_frames(x) * w) @ basis.T)


def _toy_clips(spark):
    # Made-up clips for the test: a 1 kHz tone, silence around a burst, and pure silence.
    sr = 8000
    t = np.arange(6000) / sr
    tone = (0.5 * np.sin(2 * np.pi * 1000 * t)).astype(np.float32)
    burst = np.zeros(5000, dtype=np.float32)
    burst[2100:2600] = 0.3
    rows = [(1, "tone.wav", sr, tone.tolist()), (2, "burst.wav", sr, burst.tolist()),
            (3, "quiet.wav", sr, [0.0] * 700)]
    return spark.createDataFrame(rows, "clip_id bigint, file_name string, sr bigint, samples array<float>")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_spectrogram_equals_direct_dft(spark, request, which):
    root = request.getfixturevalue(which)
    clips = _clips(spark, root)
    got = {}
    for r in audio.clip_spectrogram(spark, root).collect():
        got.setdefault(r.clip_id, {})[r.frame] = np.asarray(r.magnitudes)
    for cid, (_, x) in clips.items():
        want = _dft_magnitudes(x)
        assert sorted(got[cid]) == list(range(len(want)))
        mat = np.stack([got[cid][t] for t in range(len(want))])
        assert np.allclose(mat, want, rtol=1e-9, atol=1e-9)


def test_decibels_peak_and_mel(spark, sf):
    clips = _clips(spark, sf)
    db = {(r.clip_id, r.frame): np.asarray(r.db) for r in audio.clip_decibels(spark, sf).collect()}
    peak = {r.clip_id: r for r in audio.clip_peak_frequency(spark, sf).collect()}
    mel = {(r.clip_id, r.frame): np.asarray(r.mel) for r in audio.clip_mel_spectrogram(spark, sf).collect()}
    for cid, (sr, x) in clips.items():
        s = _dft_magnitudes(x)
        ref = s.max()
        want = 20 * np.log10(np.maximum(s, 1e-5)) - 20 * np.log10(max(ref, 1e-5))
        want = np.maximum(want, want.max() - 80)
        for t in range(len(s)):
            assert np.allclose(db[(cid, t)], want[t], atol=1e-7)
        p = peak[cid]
        assert math.isclose(p.magnitude, ref, rel_tol=1e-9)
        assert math.isclose(s[p.frame, p.bin], ref, rel_tol=1e-9)
        assert math.isclose(p.frequency, p.bin * sr / 2048)
        filters = _slaney_filters(sr)
        for t in range(len(s)):
            assert np.allclose(mel[(cid, t)], filters @ (s[t] ** 2), rtol=1e-9, atol=1e-12)


def _slaney_filters(sr):
    def to_mel(f):
        return 3 * f / 200 if f < 1000 else 15 + 27 * math.log(f / 1000) / math.log(6.4)

    def to_hz(m):
        return 200 * m / 3 if m < 15 else 1000 * math.exp((m - 15) * math.log(6.4) / 27)

    top = to_mel(sr / 2)
    edges = [to_hz(top * i / 129) for i in range(130)]
    w = np.zeros((128, 1025))
    for m in range(128):
        for k in range(1025):
            f = k * sr / 2048
            rise = (f - edges[m]) / (edges[m + 1] - edges[m])
            fall = (edges[m + 2] - f) / (edges[m + 2] - edges[m + 1])
            w[m, k] = max(0.0, min(rise, fall)) * 2 / (edges[m + 2] - edges[m])
    return w


def _trim(x):
    rms = np.sqrt((_frames(x) ** 2).mean(axis=1))
    top = rms.max()
    if top == 0:
        return 0, 0
    with np.errstate(divide="ignore"):
        loud = np.nonzero(20 * np.log10(rms / top) > -60)[0]
    return 512 * loud[0], min(len(x), 512 * (loud[-1] + 1))


@pytest.mark.parametrize("which", ["sf", "odd", "toy"])
def test_trim_silence(spark, request, which):
    if which == "toy":
        df = _toy_clips(spark)
        clips = {r.clip_id: (r.sr, np.asarray(r.samples, dtype=np.float64)) for r in df.collect()}
        got = {r.clip_id: r for r in audio.trim_silence(df).collect()}
    else:
        root = request.getfixturevalue(which)
        clips = _clips(spark, root)
        got = {r.clip_id: r for r in audio.clip_trim_silence(spark, root).collect()}
    for cid, (_, x) in clips.items():
        start, end = _trim(x)
        r = got[cid]
        assert (r.start, r.end, r.n_samples) == (start, end, end - start)
    if which == "toy":
        assert (got[3].start, got[3].end) == (0, 0)


def test_pure_tone_peaks_at_its_bin(spark):
    peak = {r.clip_id: r for r in audio.peak_frequency(audio.spectrogram(_toy_clips(spark))).collect()}
    assert peak[1].bin == round(1000 * 2048 / 8000)


def test_wav_decoding_round_trip(spark, tmp_path):
    rng = np.random.default_rng(7)
    ints = rng.integers(-32768, 32767, size=(900, 2), dtype=np.int16)
    with wave.open(str(tmp_path / "st.wav"), "wb") as w:
        w.setnchannels(2)
        w.setsampwidth(2)
        w.setframerate(22050)
        w.writeframes(ints.tobytes())
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(8000)
        w.writeframes(ints[:, 0].tobytes())
    (tmp_path / "mono.wav").write_bytes(buf.getvalue())
    got = audio.read_wav_folder(spark, str(tmp_path)).collect()
    assert sorted(r.clip_id for r in got) == [1, 2]
    rows = {r.file_name.rsplit("/", 1)[-1]: r for r in got}
    assert rows["mono.wav"].sr == 8000 and rows["st.wav"].sr == 22050
    assert np.array_equal(np.asarray(rows["mono.wav"].samples, dtype=np.float32),
                          ints[:, 0].astype(np.float32) / 32768)
    want = (ints.astype(np.float32) / 32768).mean(axis=1, dtype=np.float32)
    assert np.allclose(np.asarray(rows["st.wav"].samples), want, atol=1e-7)


def test_power_decibels_of_mel_bands(spark, sf):
    mel = audio.mel_spectrogram(audio.spectrogram(audio.audio_clips(spark, sf)))
    rows = audio.decibels(mel, kind="power", col="mel").collect()
    raw = {(r.clip_id, r.frame): np.asarray(r.mel) for r in mel.collect()}
    by_clip = {}
    for (cid, t), v in raw.items():
        by_clip.setdefault(cid, []).append(v)
    for r in rows:
        ref = max(v.max() for v in by_clip[r.clip_id])
        want = 10 * np.log10(np.maximum(raw[(r.clip_id, r.frame)], 1e-10)) - 10 * np.log10(max(ref, 1e-10))
        assert np.allclose(r.db, np.maximum(want, -80), atol=1e-7)
