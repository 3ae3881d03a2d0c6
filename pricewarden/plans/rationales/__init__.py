"""Audit rationale generation: worklist, prompts, LLM reply parsing and write-back."""
