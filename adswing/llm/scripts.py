"""Unicode ranges for writing systems that need special handling."""

# Thai, Lao, Myanmar, Khmer, kana and Han ideographs don't separate words with spaces. These are their Unicode blocks,
# written as the body of a regex character class that is valid in both Java and RE2.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)
