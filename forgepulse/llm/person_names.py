"""Word lists for detecting and replacing person names."""

# Common given names by script and gender, excluding those that are also common words.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Aisha Alice Amanda Amelia Angela Anna Anne Barbara Camille Carmen Catherine Charlotte Chloé
        Claire Claudia Elena Elizabeth Emily Emma Eva Fatima Giulia Hannah Helen Ingrid Isabel Jane
        Jennifer Jessica Julia Julie Karen Katharina Laura Linda Lisa Lucía Margaret Maria María
        Marie Marta Mary Monika Nancy Nathalie Olga Olivia Patricia Petra Priya Rachel Rebecca
        Sabine Sandra Sarah Sofia Sophie Susan Ursula Yuki
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles
        Christopher Daniel David Diego Edward Eric Francisco François George Giovanni Hans Henry
        Hiroshi Ivan Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Lukas Manuel
        Marco Matthew Michael Miguel Mohammed Nicolas Omar Pablo Paul Pedro Peter Philippe Pierre
        Rahul Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей
    """.split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Χριστίνα".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Titles that precede a name, keyed by the gender they indicate, and honorific suffixes used in
# Chinese and Japanese.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Srta Госпожа".split(),
    "male": "Mr Sir Herr Monsieur Señor Sr Господин".split(),
    None: "Mx Dr Prof Professor President Senator Judge".split(),
}
TRAILING_TITLES = ["先生", "女士", "小姐", "さん"]

# The most common Chinese surnames, and the first characters of common Japanese surnames.
HAN_SURNAMES = (
    "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林罗羅高郑鄭梁谢謝宋唐许許韩韓冯邓曹彭曾肖董袁潘蔡"
    "佐鈴田伊渡山"
)

# Lowercase name particles. They reveal little about a person, so they are not replaced.
PARTICLES = (
    "al bin da de del della den der di dos du el ibn la le ten ter van von zu".split()
)

# Context words that often appear immediately before or after a person's name.
GREETINGS = frozenset(
    "dear hello hi hallo liebe lieber cher chère bonjour hola".split()
)
PERSON_LEFT_CUES = GREETINGS | frozenset(
    "asked author called contact met name named regards said says signed sincerely told".split()
)
PERSON_RIGHT_CUES = frozenset(
    "asked born died explained replied said says told who wrote sagte schrieb dijo écrit".split()
)

# Words that precede or end the name of a non-person entity, such as a place or organisation.
NON_PERSON_LEFT_CUES = frozenset("a an the at in near our this your".split())
NON_PERSON_NOUNS = frozenset("""
    academy agency airport association avenue bank center centre city college commons company corp
    corporation council county department foundation gmbh group hospital hotel inc institute island
    licence license llc ltd ministry mountains museum policy press project republic river road
    school service society square states station street systems team university valley
    """.split())

# The cues and nouns above, plus English, German, French and Spanish function words and forms of
# address.
NAME_STOPWORDS = (
    PERSON_LEFT_CUES | PERSON_RIGHT_CUES | NON_PERSON_LEFT_CUES | NON_PERSON_NOUNS
) | frozenset(
    """
    about after all and are as be before but by for from had has have he her his how if is it its
    my no not of on or please she so thanks that their then there these they to today was we were
    what when where which why with yesterday you
    aber auf das dem den der die ein eine er es für ich im ist mit nicht sie und wir
    avec ce dans des elle en est et il je la le les mais nous pas pour que qui sur un une vous
    con del el las los para pero por se una
    colleagues customer everyone friends madam reader world
    """.split()
)

# Surname suffixes that indicate gender.
GENDERED_ENDINGS = """
    ова ева ина ская ов ев ин ский ova eva ska ov ev ski dóttir ου ος ης
""".split()
