"""Readers and writers for input tables, the play store, file trees and fetched documents."""
