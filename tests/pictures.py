"""Made-up picture files, written by Java's own encoders."""

import numpy as np


def picture_file(spark, samples: np.ndarray, form: str = "png", bits: int = 8, interlaced: bool = False) -> bytes:
    """PNG or JPEG bytes of an array of height x width x channels (grey, RGB or RGBA)."""
    java = spark.sparkContext._jvm
    image_type = java.java.awt.image.BufferedImage
    height, width, channels = samples.shape
    kind = {1: image_type.TYPE_BYTE_GRAY if bits == 8 else image_type.TYPE_USHORT_GRAY, 3: image_type.TYPE_3BYTE_BGR,
            4: image_type.TYPE_4BYTE_ABGR}[channels]
    image = image_type(width, height, kind)
    raster = image.getRaster()
    for y, x, c in np.ndindex(samples.shape):
        raster.setSample(x, y, c, int(samples[y, x, c]))
    out = java.java.io.ByteArrayOutputStream()
    stream = java.javax.imageio.ImageIO.createImageOutputStream(out)
    writer = java.javax.imageio.ImageIO.getImageWritersByFormatName(form).next()
    writer.setOutput(stream)
    how = writer.getDefaultWriteParam()
    if interlaced:
        how.setProgressiveMode(java.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    writer.write(None, java.javax.imageio.IIOImage(image, None, None), how)
    stream.flush()
    return bytes(out.toByteArray())
