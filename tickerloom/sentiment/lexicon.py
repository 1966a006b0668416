"""Vietnamese lexicons and regex patterns used by the text features."""

from dataclasses import dataclass

# Token alphabet, number pattern, monetary magnitude words and the ticker pattern for title prefixes.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáạảãâầấậẩẫăằắặẳẵèéẹẻẽêềếệểễìíịỉĩòóọỏõôồốộổỗơờớợởỡùúụủũưừứựửữỳýỵỷỹđ"
NUMBER_PATTERN = r"\d+[.,]?\d*"
MONEY_UNITS = ("tỷ", "triệu", "nghìn")
TICKER_PATTERN = "[A-Z]{2,5}"

# Finance terms and their synonyms, used for data augmentation.
SYNONYMS = {
    "tăng": ["tăng trưởng", "tăng lên", "đi lên"],
    "lãi": ["lợi nhuận", "có lãi"],
    "vượt": ["vượt qua", "vượt mức"],
    "giảm": ["sụt giảm", "đi xuống", "giảm sút"],
    "lỗ": ["thua lỗ", "lỗ ròng"],
    "phạt": ["xử phạt", "bị phạt"],
}


@dataclass(frozen=True)
class Lexicon:
    """Keywords matched against the plain text and patterns matched against the number-masked text."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]
    neutral: tuple[str, ...]
    strong_positive: tuple[str, ...]
    strong_negative: tuple[str, ...]
    money: tuple[str, ...] = ("tỷ", "triệu", "MONEY")


# Full lexicon used for model training.
TRAINING_LEXICON = Lexicon(
    positive=(
        "tăng trưởng",
        "lợi nhuận tăng",
        "doanh thu tăng",
        "cổ tức",
        "kỷ lục",
        "thành công",
        "bứt phá",
        "tích cực",
        "phục hồi",
        "tăng mạnh",
        "hoàn tất",
        "ký kết",
        "tăng vọt",
        "chia cổ tức",
        "lãi ròng tăng",
        "vượt kế hoạch",
        "tăng",
        "lãi",
        "vượt",
        "khả quan",
    ),
    negative=(
        "thua lỗ",
        "lỗ ròng",
        "bán giải chấp",
        "xử phạt",
        "vi phạm",
        "cảnh báo",
        "kiểm soát",
        "lao dốc",
        "bán ròng",
        "sụt giảm",
        "giảm sâu",
        "tăng lỗ",
        "lỗ nặng",
        "giảm mạnh",
        "đình chỉ",
        "hủy niêm yết",
        "lỗ",
        "giảm",
        "phạt",
        "rủi ro",
    ),
    neutral=(
        "nghị quyết",
        "điều lệ",
        "đăng ký cuối cùng",
        "thay đổi nhân sự",
        "đại hội đồng",
        "niêm yết",
        "cbtt",
        "sửa đổi",
        "báo cáo tài chính",
        "tài liệu họp",
        "thông báo",
        "bctc",
        "giải trình",
    ),
    strong_positive=(
        r"tăng\s+PCT",
        r"lợi nhuận.{0,20}tăng",
        r"chia cổ tức",
        r"kỷ lục",
        r"MONEY.{0,10}cổ tức",
        r"PCT\s*(so|tăng)",
        r"vượt\s+kế hoạch",
    ),
    strong_negative=(
        r"lỗ\s+MONEY",
        r"giảm\s+PCT",
        r"xử phạt",
        r"bán giải chấp",
        r"cảnh báo",
        r"kiểm soát",
        r"thua lỗ",
        r"lỗ nặng",
    ),
)

# Reduced lexicon used for the serving features.
SERVING_LEXICON = Lexicon(
    positive=(
        "tăng trưởng",
        "lợi nhuận tăng",
        "doanh thu tăng",
        "cổ tức",
        "kỷ lục",
        "thành công",
        "bứt phá",
        "tích cực",
        "phục hồi",
    ),
    negative=(
        "thua lỗ",
        "lỗ ròng",
        "bán giải chấp",
        "xử phạt",
        "vi phạm",
        "cảnh báo",
        "lao dốc",
        "bán ròng",
        "sụt giảm",
    ),
    neutral=(
        "nghị quyết",
        "điều lệ",
        "đăng ký cuối cùng",
        "thay đổi nhân sự",
        "thông báo",
        "bctc",
        "giải trình",
    ),
    strong_positive=(r"tăng\s+PCT", r"lợi nhuận.{0,20}tăng"),
    strong_negative=(r"lỗ\s+MONEY", r"giảm\s+PCT"),
)
