"""Schemas, raw line readers, validation rules and record parsing for the four exports."""
