"""Readers: raw inputs to DataFrames.

Line-oriented inputs are tables of ``(path, offset, line)``: the file, the
byte offset of the line's first byte, and the line without its newline.
``lines.read_text_lines`` produces that shape from text files; the per-format
modules parse it into typed records plus a table of rejected lines.
"""
