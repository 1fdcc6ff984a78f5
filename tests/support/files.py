"""Builders for minimal PDF and DOCX test files."""

import io
import zipfile
import zlib
from pathlib import Path


def _make_pdf_stream(
    data: bytes, entries: bytes = b"", compress: bool = False
) -> bytes:
    if compress:
        data = zlib.compress(data)
        entries = entries + b" /Filter /FlateDecode"
    return b"<< %s /Length %d >>\nstream\n%s\nendstream" % (entries, len(data), data)


def make_grayscale_image(pixels: bytes) -> bytes:
    """Build a grayscale PDF image object with a single row of pixels."""
    entries = b"/Subtype /Image /Width %d /Height 1 /ColorSpace /DeviceGray /BitsPerComponent 8"
    return _make_pdf_stream(pixels, entries % len(pixels), compress=True)


def make_pdf(
    *pages: bytes,
    compress: bool = False,
    trailer: bytes = b"",
    extra: bytes | None = None,
) -> bytes:
    """Build a PDF from content streams or images, storing the page objects in reverse order."""
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b""]
    page_refs = []
    for page in reversed(pages):
        resources = b""
        if b"/Subtype /Image" in page:
            objects.append(page)
            resources = b"/XObject << /Im1 %d 0 R >>" % len(objects)
            page = b"/Im1 Do"
        objects.append(_make_pdf_stream(page, compress=compress))
        page_template = b"<< /Type /Page /Resources << %s >> /Contents %d 0 R >>"
        objects.append(page_template % (resources, len(objects)))
        page_refs.insert(0, b"%d 0 R" % len(objects))
    objects[1] = b"<< /Type /Pages /Kids [%s] >>" % b" ".join(page_refs)
    if extra:
        objects.append(extra)

    body = b"%PDF-1.4\n"
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for object_number, content in enumerate(objects, 1):
        xref_table += b"%010d 00000 n \n" % len(body)
        body += b"%d 0 obj\n%s\nendobj\n" % (object_number, content)
    footer = b"trailer\n<< /Root 1 0 R %s >>\nstartxref\n%d\n%%%%EOF\n" % (
        trailer,
        len(body),
    )
    return body + xref_table + footer


def make_pdf_paragraph(text: str, x: int = 50, y: int = 700) -> bytes:
    """Build the content stream operators that draw one line of text."""
    return b"BT /F1 10 Tf %d %d Td (%s) Tj ET\n" % (x, y, text.encode("cp1252"))


def make_text_pdf(*paragraphs: str) -> bytes:
    """Build a single-page PDF containing the given paragraphs."""
    return make_pdf(
        b"".join(
            make_pdf_paragraph(text, y=700 - 20 * n)
            for n, text in enumerate(paragraphs)
        )
    )


def make_zip(entry_name: str, content: str) -> bytes:
    """Build a ZIP archive with a single entry."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(entry_name, content)
    return buffer.getvalue()


def make_docx(body_xml: str) -> bytes:
    """Build a DOCX file with the given body XML."""
    document = f'<w:document xmlns:w="urn:example:words"><w:body>{body_xml}</w:body></w:document>'
    return make_zip("word/document.xml", document)


def write_files(output_dir: Path, files: dict[str, bytes]) -> str:
    """Write the files under ``output_dir`` and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)
